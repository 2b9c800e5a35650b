-- uses: weekly_province_index
SELECT measure, count(value) AS n,
       round_even(avg(value) * 1000, 0) / 1000 AS mean,
       round_even(stddev_samp(value) * 1000, 0) / 1000 AS std,
       round_even(min(value) * 1000, 0) / 1000 AS minimum,
       round_even(quantile_cont(value, 0.25) * 1000, 0) / 1000 AS q25,
       round_even(quantile_cont(value, 0.5) * 1000, 0) / 1000 AS q50,
       round_even(quantile_cont(value, 0.75) * 1000, 0) / 1000 AS q75,
       round_even(max(value) * 1000, 0) / 1000 AS maximum
FROM unnest(['total_intensity', 'event_count', 'mean_goldstein', 'intensity_per_event'])
    AS measures(measure)
LEFT JOIN (UNPIVOT (SELECT * EXCLUDE (week, province_name) FROM weekly_province_index)
           ON COLUMNS(*)::DOUBLE INTO NAME measure VALUE value) USING (measure)
GROUP BY measure
