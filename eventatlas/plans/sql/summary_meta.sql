-- uses: national_weeks, weekly_province_index, district_summary
WITH latest AS (SELECT max(event_date) AS day FROM district_events)
SELECT coalesce(sum(events), 0)::BIGINT AS total_events,
       coalesce(trunc(sum(intensity::DECIMAL(38, 2))), 0)::BIGINT AS total_intensity,
       round_even(avg(intensity) * 100, 0) / 100 AS grand_mean,
       count(*) AS week_count,
       min(week)::VARCHAR AS date_min,
       max(week)::VARCHAR AS date_max,
       (SELECT count(DISTINCT province_name) FROM weekly_province_index i
        WHERE i.total_intensity > 0) AS province_count,
       (SELECT count(*) FROM district_summary) AS district_count,
       (SELECT strftime(day - 30, '%d %b %Y') FROM latest) AS map_curr_start,
       (SELECT strftime(day, '%d %b %Y') FROM latest) AS map_curr_end,
       (SELECT strftime(day - 60, '%d %b %Y') FROM latest) AS map_prev_start,
       (SELECT strftime(day - 30, '%d %b %Y') FROM latest) AS map_prev_end
FROM national_weeks
