-- uses: national_weeks
SELECT week, intensity,
       CASE WHEN row_number() OVER (ORDER BY week) >= 4
            THEN avg(intensity) OVER (ORDER BY week ROWS 3 PRECEDING) END AS rolling4,
       avg(intensity) OVER () AS grand_mean,
       row_number() OVER (ORDER BY intensity DESC, week) = 1 AS is_peak
FROM national_weeks
