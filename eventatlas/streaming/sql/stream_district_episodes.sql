-- uses: scored_events
WITH days AS (
    SELECT adm2_pcode, event_date, count(intensity) AS n, coalesce(sum(intensity), 0) AS total,
           event_date - lag(event_date) OVER (PARTITION BY adm2_pcode ORDER BY event_date) AS pause
    FROM scored_events WHERE adm2_pcode IS NOT NULL GROUP BY adm2_pcode, event_date
)
SELECT adm2_pcode, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*)::INT AS active_days, sum(n)::BIGINT AS event_count, sum(total) AS total_intensity
FROM (SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY adm2_pcode ORDER BY event_date)
                AS episode
      FROM days)
GROUP BY adm2_pcode, episode
