-- uses: weekly_province_index, scored_events
SELECT *
FROM weekly_province_index
JOIN (
    SELECT week, province_name,
           round_even(sum(coalesce(intensity, 0)) FILTER (early) * 100, 0) / 100 AS old_intensity,
           CASE WHEN bool_or(early) THEN count(intensity) FILTER (early) END AS old_count,
           CASE WHEN bool_and(early) THEN 'kept'
                WHEN bool_or(early) THEN 'restated' ELSE 'inserted' END AS outcome
    FROM (SELECT *, added_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS early FROM scored_events)
    GROUP BY ALL
) USING (week, province_name)
