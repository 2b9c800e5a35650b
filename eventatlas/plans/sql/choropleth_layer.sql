-- uses: district_edges, period_sums
WITH rings AS (
    SELECT adm2_pcode, abs(sum(turn)) / 2 * if(ring_no = 1, 1, -1) AS weight,
           sum((x1 + x2) * turn) / (3 * sum(turn)) AS x,
           sum((y1 + y2) * turn) / (3 * sum(turn)) AS y
    FROM (SELECT *, x1 * y2 - x2 * y1 AS turn FROM district_edges)
    GROUP BY adm2_pcode, polygon_no, ring_no
), shapes AS (
    SELECT adm2_pcode, sum(weight) AS area,
           sum(x * weight) / area AS centre_long, sum(y * weight) / area AS centre_lat
    FROM rings GROUP BY adm2_pcode
)
SELECT adm2_pcode, area, centre_long, centre_lat, coalesce(sum(curr), 0) AS curr_intensity,
       coalesce(sum(curr) - sum(prev), 0) AS intensity_change,
       curr_intensity / nullif(area, 0) AS density
FROM district_boundaries
LEFT JOIN shapes USING (adm2_pcode)
LEFT JOIN period_sums USING (adm2_pcode)
GROUP BY adm2_pcode, area, centre_long, centre_lat
