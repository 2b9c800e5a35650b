-- uses: clean_events, feed_rows
SELECT event_id, sqldate, eventcode, actiongeo_lat, actiongeo_long, goldsteinscale, nummentions,
       numsources, adm2_pcode,
       CASE WHEN first_id IS NULL THEN 'inserted'
            WHEN first_id = event_id THEN 'kept' ELSE 'replaced' END AS outcome
FROM clean_events
LEFT JOIN (
    SELECT sqldate, eventcode, actiongeo_lat, actiongeo_long,
           first(event_id ORDER BY numsources DESC NULLS LAST, event_id) AS first_id
    FROM feed_rows WHERE monitored AND arrival_date < DATE '2025-07-01' GROUP BY ALL
) USING (sqldate, eventcode, actiongeo_lat, actiongeo_long)
