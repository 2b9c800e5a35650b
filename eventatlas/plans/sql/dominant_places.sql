-- uses: clean_events
WITH names AS (
    SELECT coalesce(adm2_pcode, 'UNKNOWN') AS pcode, actiongeo_lat AS y, actiongeo_long AS x,
           actiongeo_fullname AS name, count(*) AS n
    FROM clean_events GROUP BY ALL
), spots AS (
    SELECT pcode, y, x, sum(n)::BIGINT AS total,
           first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL) AS usual
    FROM names GROUP BY ALL
)
SELECT pcode, (sum(total) OVER area)::BIGINT AS row_count, count(*) OVER area AS places,
       y AS top_lat, x AS top_long, total AS top_rows, total / row_count AS top_share,
       usual AS top_name
FROM spots
WINDOW area AS (PARTITION BY pcode)
QUALIFY row_number() OVER (area ORDER BY total DESC, y, x) = 1
