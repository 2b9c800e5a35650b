-- The weekly province index added up per week.
-- uses: weekly_province_index
SELECT week, round_even(sum(total_intensity) * 100, 0) / 100 AS intensity,
       sum(event_count) AS events
FROM weekly_province_index
GROUP BY week
