-- uses: scored_events, week_spine
WITH dense AS (
    SELECT pcode, week, coalesce(sum(intensity), 0) AS intensity
    FROM (SELECT pcode, unnest((SELECT list(week) FROM week_spine)) AS week
          FROM (SELECT DISTINCT pcode FROM scored_events))
    LEFT JOIN scored_events USING (pcode, week)
    GROUP BY pcode, week
)
SELECT pcode, week, intensity,
       avg(intensity) OVER earlier AS baseline_mean,
       stddev_samp(intensity) OVER earlier AS baseline_std,
       (intensity - baseline_mean) / baseline_std AS z_score
FROM dense
WINDOW earlier AS (PARTITION BY pcode ORDER BY week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 12 AND min(intensity) OVER earlier < max(intensity) OVER earlier
    AND z_score > 3
