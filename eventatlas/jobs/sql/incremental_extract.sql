-- uses: feed_rows
SELECT (sqldate // 100)::INT AS event_month,
       count(*) FILTER (early) AS rows_before,
       count(*) FILTER (NOT early) AS rows_added,
       count(*) FILTER (sqldate < 20240611) AS rows_expired,
       count(*) FILTER (sqldate >= 20240611) AS rows_after
FROM (SELECT *, arrival_date < DATE '2026-05-12' AS early FROM feed_rows)
WHERE monitored AND sqldate >= if(early, 20240511, 20240611)
GROUP BY ALL
