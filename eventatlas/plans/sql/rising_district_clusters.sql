-- uses: period_sums, district_adjacency
WITH RECURSIVE rising AS (
    SELECT adm2_pcode, now AS curr_intensity
    FROM (SELECT adm2_pcode, round_even(sum(curr) * 100, 0) / 100 AS now,
                 round_even(sum(prev) * 100, 0) / 100 AS earlier
          FROM period_sums JOIN district_boundaries USING (adm2_pcode) GROUP BY adm2_pcode)
    WHERE if(earlier = 0, now > 0, now / earlier > 1.15)
), borders AS (
    SELECT unnest([pcode_a, pcode_b]) AS near, unnest([pcode_b, pcode_a]) AS far
    FROM district_adjacency
), reached(adm2_pcode, other) AS (
    SELECT adm2_pcode, adm2_pcode FROM rising
    UNION
    SELECT adm2_pcode, far FROM reached JOIN borders ON other = near
    WHERE far IN (SELECT adm2_pcode FROM rising)
)
SELECT adm2_pcode, own.curr_intensity, min(other) AS cluster_id, count(*)::INT AS cluster_size,
       sum(member.intensity) AS cluster_intensity
FROM reached
JOIN rising own USING (adm2_pcode)
JOIN rising member(other, intensity) USING (other)
GROUP BY ALL
