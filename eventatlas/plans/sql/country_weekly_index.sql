-- uses: feed_rows
WITH kept AS (
    SELECT actiongeo_countrycode AS country, date_trunc('week', event_date)::DATE AS week,
           nummentions * abs(goldsteinscale) AS score
    FROM feed_rows
    WHERE country IS NOT NULL AND left(eventcode, 2) IN ('14', '18', '19')
      AND event_date >= DATE '2024-06-11' AND located
    QUALIFY row_number() OVER (
        PARTITION BY country, sqldate, eventcode, actiongeo_lat, actiongeo_long
        ORDER BY numsources DESC NULLS LAST, event_id) = 1
)
SELECT *, avg(intensity) OVER (PARTITION BY country ORDER BY week ROWS 3 PRECEDING) AS rolling4
FROM (SELECT country, week, count(score) AS events, coalesce(sum(score), 0) AS intensity
      FROM kept GROUP BY ALL)
