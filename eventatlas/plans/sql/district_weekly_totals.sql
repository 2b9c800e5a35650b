-- uses: scored_events
SELECT family, week, district_name, count(intensity) AS events,
       round_even(coalesce(sum(intensity), 0) * 100, 0) / 100 AS intensity
FROM (SELECT * REPLACE ('all' AS family) FROM scored_events
      UNION ALL
      SELECT * FROM scored_events WHERE family IN ('14', '18', '19'))
GROUP BY family, week, district_name
