-- The period comparison with its trend label.
-- uses: period_comparison
SELECT * EXCLUDE (intensity_change),
       CASE WHEN prev_intensity = 0 THEN if(curr_intensity > 0, 'up', 'flat')
            WHEN curr_intensity / prev_intensity > 1.15 THEN 'up'
            WHEN curr_intensity / prev_intensity < 0.85 THEN 'down'
            ELSE 'flat' END AS trend
FROM period_comparison
