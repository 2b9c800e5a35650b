-- uses: district_summary, area_trends, period_sums
SELECT row_number() OVER (
           ORDER BY s.total_intensity DESC, district_name, pcode, province_name)::INT AS rank,
       district_name, province_name, event_count,
       round_even(s.total_intensity * 10, 0) / 10 AS total_intensity,
       coalesce(t.curr_events, 0) AS curr_events,
       round_even(coalesce(t.curr_intensity, 0) * 10, 0) / 10 AS curr_intensity,
       coalesce(t.prev_events, 0) AS prev_events,
       round_even(coalesce(t.prev_intensity, 0) * 10, 0) / 10 AS prev_intensity,
       coalesce(w.events, 0)::BIGINT AS week_events,
       round_even(coalesce(w.intensity, 0) * 10, 0) / 10 AS week_intensity,
       coalesce(t.trend, 'flat') AS trend
FROM district_summary s
LEFT JOIN area_trends t USING (pcode)
LEFT JOIN (
    SELECT pcode, sum(recent_n) AS events, round_even(sum(recent) * 100, 0) / 100 AS intensity
    FROM period_sums GROUP BY pcode
) w USING (pcode)
