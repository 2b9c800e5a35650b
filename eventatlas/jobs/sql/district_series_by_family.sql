-- uses: ranked_district_series
SELECT * FROM ranked_district_series WHERE family != 'all' AND rank <= 20
