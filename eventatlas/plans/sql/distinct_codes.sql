SELECT eventcode, row_number() OVER (ORDER BY eventcode)::INT AS code_no, count(*) AS row_count
FROM news_events
WHERE eventcode IS NOT NULL
GROUP BY eventcode
