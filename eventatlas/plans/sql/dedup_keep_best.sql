-- uses: feed_rows
SELECT event_id, sqldate, eventcode, actiongeo_fullname, actiongeo_lat, actiongeo_long,
       goldsteinscale, nummentions, numsources, count(*) OVER same_event AS reports
FROM feed_rows
WHERE located
WINDOW same_event AS (PARTITION BY sqldate, eventcode, actiongeo_lat, actiongeo_long)
QUALIFY row_number() OVER (same_event ORDER BY numsources DESC NULLS LAST, event_id) = 1
