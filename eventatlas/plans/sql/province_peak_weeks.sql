-- uses: weekly_province_index, week_spine
SELECT province_name, sum(i.total_intensity) AS total_intensity,
       count(*) FILTER (i.total_intensity > 0) AS active_weeks,
       sum(i.total_intensity) / (SELECT count(*) FROM week_spine) AS weekly_mean,
       first(week ORDER BY i.total_intensity DESC, week) AS peak_week,
       max(i.total_intensity) AS peak_intensity
FROM weekly_province_index i
GROUP BY province_name
