-- uses: district_edges
WITH edges AS (
    SELECT DISTINCT adm2_pcode, adm1_pcode,
           least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM district_edges JOIN district_boundaries USING (adm2_pcode)
    WHERE p != q
)
SELECT a.adm2_pcode AS pcode_a, b.adm2_pcode AS pcode_b, count(*) AS shared_edges,
       sum(list_distance(p, q)) AS border_length, a.adm1_pcode = b.adm1_pcode AS same_province
FROM edges a JOIN edges b USING (p, q)
WHERE a.adm2_pcode < b.adm2_pcode
GROUP BY ALL
