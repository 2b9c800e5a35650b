-- uses: feed_rows
SELECT event_id, sqldate, eventcode, actiongeo_fullname, actiongeo_lat, actiongeo_long,
       goldsteinscale, nummentions, numsources, event_date
FROM feed_rows
WHERE monitored AND sqldate >= 20240611
