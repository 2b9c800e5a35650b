-- uses: weekly_province_index
SELECT * FROM weekly_province_index
