-- uses: scored_events
WITH days AS (
    SELECT adm2_pcode, event_date AS day, count(*) FILTER (family = '14') AS protests,
           count(*) FILTER (family IN ('18', '19')) AS violent
    FROM scored_events WHERE adm2_pcode IS NOT NULL GROUP BY ALL
)
SELECT adm2_pcode, p.day AS protest_date, p.protests,
       coalesce(sum(v.violent) FILTER (p.day - v.day BETWEEN 1 AND 7), 0)::BIGINT AS violent_before,
       coalesce(sum(v.violent) FILTER (v.day - p.day BETWEEN 1 AND 7), 0)::BIGINT AS violent_after,
       min(v.day) FILTER (v.day > p.day AND v.violent > 0) AS next_violent_date
FROM days p JOIN days v USING (adm2_pcode)
WHERE p.protests > 0
GROUP BY ALL
