-- uses: weekly_province_index, week_spine
SELECT week, province_name, coalesce(total_intensity, 0) AS intensity
FROM (SELECT province_name, unnest((SELECT list(week) FROM week_spine)) AS week
      FROM (SELECT DISTINCT province_name FROM weekly_province_index))
LEFT JOIN weekly_province_index USING (week, province_name)
