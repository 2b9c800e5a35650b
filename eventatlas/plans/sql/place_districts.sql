-- Each place of the feed with every district that strictly contains it. A ray is cast north
-- across all edges of all districts; the bands of longitude only speed up finding them.
-- uses: feed_rows, district_edges
WITH crossings AS (
    SELECT x, y, adm2_pcode,
           (x1 > x) != (x2 > x) AS spans,
           y BETWEEN least(y1, y2) AND greatest(y1, y2) AS level,
           sign(x2 - x1) * ((y2 - y1) * (x - x1) - (x2 - x1) * (y - y1)) AS height
    FROM (SELECT DISTINCT actiongeo_long AS x, actiongeo_lat AS y, floor(x * 64)::BIGINT AS band
          FROM feed_rows WHERE located)
    JOIN (SELECT *, unnest(generate_series(floor(least(x1, x2) * 64)::BIGINT,
                                           floor(greatest(x1, x2) * 64)::BIGINT)) AS band
          FROM district_edges) USING (band)
    WHERE x BETWEEN least(x1, x2) AND greatest(x1, x2)
)
SELECT x AS actiongeo_long, y AS actiongeo_lat, adm2_en, adm2_pcode, adm1_en, adm1_pcode
FROM (SELECT x, y, adm2_pcode FROM crossings GROUP BY ALL
      HAVING count_if(spans AND height > 0) % 2 = 1 AND NOT bool_or(level AND height = 0))
JOIN district_boundaries USING (adm2_pcode)
