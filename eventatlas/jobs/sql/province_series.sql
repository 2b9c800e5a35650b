-- uses: pivot_weekly, line_colours
SELECT rank, week, province_name AS label, intensity AS value, border_color
FROM (
    SELECT province_name,
           row_number() OVER (ORDER BY sum(intensity::DECIMAL(38, 2)) DESC, province_name)::INT
               AS rank
    FROM pivot_weekly GROUP BY province_name
)
JOIN pivot_weekly USING (province_name)
JOIN line_colours USING (rank)
WHERE rank <= 8
