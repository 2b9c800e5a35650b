-- uses: period_sums
SELECT pcode,
       round_even(sum(curr) * 100, 0) / 100 AS curr_intensity, sum(curr_n)::BIGINT AS curr_events,
       round_even(sum(prev) * 100, 0) / 100 AS prev_intensity, sum(prev_n)::BIGINT AS prev_events,
       round_even((sum(curr) - sum(prev)) * 100, 0) / 100 AS intensity_change
FROM period_sums
GROUP BY pcode
