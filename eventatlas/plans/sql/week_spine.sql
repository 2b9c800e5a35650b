-- uses: scored_events
SELECT week, row_number() OVER (ORDER BY week)::INT AS week_no
FROM scored_events
GROUP BY week
