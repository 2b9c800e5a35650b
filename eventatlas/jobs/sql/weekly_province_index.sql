-- uses: scored_events
SELECT week, province_name,
       round_even(coalesce(sum(intensity), 0) * 100, 0) / 100 AS total_intensity,
       count(intensity) AS event_count,
       round_even(avg(scale) * 1000, 0) / 1000 AS mean_goldstein,
       round_even(sum(intensity) / count(intensity) * 1000, 0) / 1000 AS intensity_per_event
FROM scored_events
GROUP BY ALL
