-- District events with their intensity, week, family and filled labels.
SELECT incident_id, event_date, added_at, adm2_pcode, eventcode,
       date_trunc('week', event_date)::DATE AS week,
       left(eventcode, 2) AS family,
       coalesce(adm2_pcode, 'UNKNOWN') AS pcode,
       coalesce(adm2_en, 'Unknown') AS district_name,
       coalesce(adm1_en, 'Unknown') AS province_name,
       if(isfinite(goldsteinscale), goldsteinscale, NULL) AS scale,
       nummentions * abs(scale) AS intensity,
       max(event_date) OVER () - event_date AS age
FROM district_events
