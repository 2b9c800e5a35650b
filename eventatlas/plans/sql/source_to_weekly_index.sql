-- uses: clean_events
SELECT date_trunc('week', event_date)::DATE AS week, coalesce(adm1_en, 'Unknown') AS province_name,
       round_even(coalesce(sum(intensity), 0) * 100, 0) / 100 AS total_intensity,
       count(intensity) AS event_count,
       round_even(avg(scale) * 1000, 0) / 1000 AS mean_goldstein,
       round_even(sum(intensity) / count(intensity) * 1000, 0) / 1000 AS intensity_per_event
FROM (SELECT *, goldsteinscale AS scale, nummentions * abs(scale) AS intensity FROM clean_events)
GROUP BY ALL
