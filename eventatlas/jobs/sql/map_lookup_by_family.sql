-- uses: period_sums
SELECT family, pcode,
       round_even(sum(p.curr) * 100, 0) / 100 AS curr,
       round_even(sum(p.prev) * 100, 0) / 100 AS prev,
       round_even((sum(p.curr) - sum(p.prev)) * 100, 0) / 100 AS change,
       sum(curr_n)::BIGINT AS curr_ev, sum(prev_n)::BIGINT AS prev_ev
FROM period_sums p
WHERE family IN ('14', '18', '19')
GROUP BY family, pcode
