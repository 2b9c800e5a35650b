-- uses: scored_events
SELECT week - back AS window_start, province_name, family, week - back + 27 AS window_end,
       count(intensity) AS event_count, coalesce(sum(intensity), 0) AS total_intensity
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM scored_events)
GROUP BY ALL
