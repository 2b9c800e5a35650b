-- uses: scored_events
SELECT incident_id, strftime(event_date, '%Y%m%d')::BIGINT AS date_key,
       strftime(event_date, '%d %b %Y') AS date_label,
       week, family, intensity, pcode, district_name, province_name
FROM scored_events
