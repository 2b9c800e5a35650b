-- The zero-filled weekly series of every district name, ranked within each family and measure.
-- uses: district_weekly_totals, week_spine
WITH points AS (
    SELECT family, week, district_name AS label,
           unnest(['count', 'intensity']) AS measure, unnest([events::DOUBLE, intensity]) AS value
    FROM district_weekly_totals
), ranks AS (
    SELECT family, measure, label,
           row_number() OVER (PARTITION BY family, measure
                              ORDER BY sum(value::DECIMAL(38, 2)) DESC, label)::INT AS rank
    FROM points GROUP BY family, measure, label
)
SELECT family, measure, rank, week, label, coalesce(value, 0) AS value
FROM (SELECT *, unnest((SELECT list(week) FROM week_spine)) AS week FROM ranks)
LEFT JOIN points USING (family, measure, label, week)
