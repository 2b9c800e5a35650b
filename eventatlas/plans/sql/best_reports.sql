-- The best report of each extracted event inside the box.
-- uses: extract_events
SELECT *
FROM extract_events
WHERE actiongeo_lat BETWEEN -11 AND 6 AND actiongeo_long BETWEEN 95 AND 141
QUALIFY row_number() OVER (PARTITION BY sqldate, eventcode, actiongeo_lat, actiongeo_long
                           ORDER BY numsources DESC NULLS LAST, event_id) = 1
