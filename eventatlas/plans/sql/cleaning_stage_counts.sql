-- uses: extract_events, best_reports, clean_events
SELECT 1 AS stage_no, 'source' AS stage, count(*) AS row_count FROM news_events
UNION ALL SELECT 2, 'extracted', count(*) FROM extract_events
UNION ALL SELECT 3, 'with_coordinates', count(actiongeo_lat + actiongeo_long) FROM extract_events
UNION ALL SELECT 4, 'in_box', count(*) FROM extract_events
          WHERE actiongeo_lat BETWEEN -11 AND 6 AND actiongeo_long BETWEEN 95 AND 141
UNION ALL SELECT 5, 'deduplicated', count(*) FROM best_reports
UNION ALL SELECT 6, 'joined', count(*) FROM clean_events
UNION ALL SELECT 7, 'matched', count(adm2_pcode) FROM clean_events
UNION ALL SELECT 8, 'unmatched', count(*) FROM clean_events WHERE adm2_pcode IS NULL
