-- uses: scored_events
SELECT *,
       CASE WHEN prev_intensity = 0 THEN if(curr_intensity > 0, 'up', 'flat')
            WHEN curr_intensity / prev_intensity > 1.15 THEN 'up'
            WHEN curr_intensity / prev_intensity < 0.85 THEN 'down'
            ELSE 'flat' END AS trend
FROM (
    SELECT event_date + later::INT AS as_of, pcode,
           round_even(coalesce(sum(intensity) FILTER (later < 30), 0) * 100, 0) / 100
               AS curr_intensity,
           count(intensity) FILTER (later < 30) AS curr_events,
           round_even(coalesce(sum(intensity) FILTER (later >= 30), 0) * 100, 0) / 100
               AS prev_intensity,
           count(intensity) FILTER (later >= 30) AS prev_events
    FROM (SELECT *, unnest(range(60)) AS later FROM scored_events)
    WHERE later <= age
    GROUP BY ALL
)
WHERE as_of >= (SELECT min(event_date) + 59 FROM district_events)
