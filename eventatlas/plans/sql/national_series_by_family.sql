-- uses: scored_events, week_spine
SELECT family, week, events, round_even(total * 100, 0) / 100 AS intensity,
       round_even(avg(events) OVER recent * 100, 0) / 100 AS rolling4_count,
       round_even(avg(total) OVER recent * 100, 0) / 100 AS rolling4_intens
FROM (
    SELECT family, week, count(intensity) AS events, coalesce(sum(intensity), 0) AS total
    FROM (SELECT week, unnest(['14', '18', '19']) AS family FROM week_spine)
    LEFT JOIN scored_events USING (family, week)
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY family ORDER BY week ROWS 3 PRECEDING)
