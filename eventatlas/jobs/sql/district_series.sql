-- uses: ranked_district_series, line_colours
SELECT measure, rank, week, label, value, border_color
FROM ranked_district_series JOIN line_colours USING (rank)
WHERE family = 'all' AND rank <= 25
