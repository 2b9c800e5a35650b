-- uses: best_reports, place_districts
SELECT * FROM best_reports LEFT JOIN place_districts USING (actiongeo_lat, actiongeo_long)
