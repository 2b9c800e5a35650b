-- Unrounded sums of the current period, the previous one and the last seven days.
-- uses: scored_events
SELECT pcode, adm2_pcode, family,
       coalesce(sum(intensity) FILTER (age < 30), 0) AS curr,
       count(intensity) FILTER (age < 30) AS curr_n,
       coalesce(sum(intensity) FILTER (age >= 30), 0) AS prev,
       count(intensity) FILTER (age >= 30) AS prev_n,
       coalesce(sum(intensity) FILTER (age < 7), 0) AS recent,
       count(intensity) FILTER (age < 7) AS recent_n
FROM scored_events
WHERE age < 60
GROUP BY ALL
