-- uses: scored_events
WITH districts AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, province_name, pcode,
           count(intensity) AS n, coalesce(sum(intensity), 0) AS total
    FROM scored_events GROUP BY ALL
), provinces AS (
    SELECT month_start, province_name, sum(n)::BIGINT AS n, sum(total) AS total
    FROM districts GROUP BY ALL
), nation AS (
    SELECT month_start, sum(n)::BIGINT AS n, sum(total) AS total FROM provinces GROUP BY ALL
)
SELECT month_start, 'district' AS area_level, province_name, pcode, d.n AS event_count,
       d.total AS total_intensity, d.total / nullif(p.total, 0) AS share_of_parent
FROM districts d JOIN provinces p USING (month_start, province_name)
UNION ALL
SELECT month_start, 'province', province_name, NULL, p.n, p.total, p.total / nullif(a.total, 0)
FROM provinces p JOIN nation a USING (month_start)
UNION ALL
SELECT month_start, 'nation', NULL, NULL, n, total, NULL FROM nation
