-- uses: scored_events
WITH calendar AS (
    SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)::DATE[] AS days
    FROM scored_events
), silent AS (
    SELECT province_name, event_date,
           event_date - row_number() OVER (PARTITION BY province_name ORDER BY event_date)::INT
               AS run
    FROM (SELECT province_name, unnest((SELECT days FROM calendar)) AS event_date
          FROM (SELECT DISTINCT province_name FROM scored_events))
    ANTI JOIN scored_events USING (province_name, event_date)
)
SELECT province_name, min(event_date) AS gap_start, max(event_date) AS gap_end,
       count(*)::INT AS gap_days,
       count_if(event_date NOT IN (SELECT event_date FROM scored_events))::INT AS outage_days
FROM silent
GROUP BY province_name, run
HAVING count(*) >= 7
