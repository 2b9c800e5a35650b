-- uses: area_trends
SELECT * FROM area_trends
