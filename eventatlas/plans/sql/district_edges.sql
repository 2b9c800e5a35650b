-- Every pair of consecutive points of every ring.
SELECT adm2_pcode, polygon_no, ring_no, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM (
        SELECT adm2_pcode, polygon_no,
               unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
        FROM (SELECT adm2_pcode, unnest(geom) AS polygon, generate_subscripts(geom, 1) AS polygon_no
              FROM district_boundaries)
    )
)
