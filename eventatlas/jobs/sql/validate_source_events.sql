-- uses: feed_rows
SELECT event_id, reason, count(*) AS deliveries
FROM (
    SELECT event_id,
           event_date IS NULL AS bad_date,
           NOT coalesce(regexp_full_match(eventcode, '[0-9]{2,4}'), false) AS bad_code,
           NOT located AS no_coordinates,
           located AND (abs(actiongeo_lat) > 90 OR abs(actiongeo_long) > 180) AS off_globe,
           located AND actiongeo_countrycode = 'ID' AND NOT in_box AS outside_box,
           nummentions IS NULL OR goldsteinscale IS NULL AS unscored
    FROM feed_rows
) UNPIVOT (applies FOR reason IN (COLUMNS(* EXCLUDE (event_id))))
WHERE applies
GROUP BY ALL
