-- uses: place_districts
SELECT event_id, adm2_en, adm2_pcode, adm1_en, adm1_pcode
FROM news_events LEFT JOIN place_districts USING (actiongeo_lat, actiongeo_long)
