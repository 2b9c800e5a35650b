-- uses: feed_rows
SELECT actiongeo_countrycode AS country, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events, count(*) - count(event_date) AS invalid_dates,
       min(event_date) AS earliest, max(event_date) AS latest,
       (max(event_date) - min(event_date))::INT AS span_days,
       count(DISTINCT date_trunc('week', event_date)) AS weeks
FROM feed_rows
GROUP BY country
