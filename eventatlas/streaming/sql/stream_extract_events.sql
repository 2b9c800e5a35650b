-- uses: extract_events
SELECT DISTINCT * FROM extract_events
