-- uses: feed_rows
SELECT *, sum(events) OVER (PARTITION BY country ORDER BY lag_days)
          / sum(events) OVER (PARTITION BY country) AS cumulative_share
FROM (SELECT actiongeo_countrycode AS country, (arrival_date - event_date)::INT AS lag_days,
             count(DISTINCT event_id) AS events
      FROM feed_rows WHERE event_date IS NOT NULL GROUP BY ALL)
