-- The feed with NaN as null, its dates parsed, and the tests that extraction and cleaning apply.
-- It asks isfinite, because DuckDB can answer isnan with false for a NaN read from Parquet.
SELECT * REPLACE (if(isfinite(actiongeo_lat), actiongeo_lat, NULL) AS actiongeo_lat,
                  if(isfinite(actiongeo_long), actiongeo_long, NULL) AS actiongeo_long,
                  if(isfinite(goldsteinscale), goldsteinscale, NULL) AS goldsteinscale,
                  if(isfinite(avgtone), avgtone, NULL) AS avgtone),
       CASE WHEN sqldate BETWEEN 10000000 AND 99999999
            THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS event_date,
       make_timestamp(epoch_us(added_at))::DATE AS arrival_date,
       coalesce(isfinite(actiongeo_lat) AND isfinite(actiongeo_long), false) AS located,
       actiongeo_lat BETWEEN -11 AND 6 AND actiongeo_long BETWEEN 95 AND 141 AS in_box,
       actiongeo_countrycode = 'ID' AND left(eventcode, 2) IN ('14', '18', '19') AS monitored
FROM news_events
