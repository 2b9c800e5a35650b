-- uses: feed_rows
SELECT arrival_date, count(*) AS row_count,
       count(*) FILTER (NOT located) AS no_coordinates,
       count(*) FILTER (nummentions IS NULL OR goldsteinscale IS NULL) AS unscored,
       count(*) FILTER (event_date IS NULL) AS invalid_dates,
       count(*) FILTER (arrival_date - event_date > 7) AS late_rows
FROM feed_rows
GROUP BY arrival_date
