-- uses: national_weeks
SELECT week, intensity,
       round_even(avg(intensity) OVER (ORDER BY week ROWS 3 PRECEDING) * 100, 0) / 100 AS rolling4
FROM national_weeks
