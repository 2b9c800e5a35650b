-- uses: scored_events, area_trends, period_comparison
SELECT pcode,
       row_number() OVER (PARTITION BY pcode ORDER BY intensity DESC, incident_id)::INT AS rank,
       incident_id, intensity, intensity / nullif(intensity_change, 0) AS share_of_rise
FROM (SELECT pcode, incident_id, sum(intensity) AS intensity
      FROM scored_events WHERE age < 30 GROUP BY ALL)
JOIN area_trends USING (pcode)
JOIN period_comparison USING (pcode)
WHERE trend = 'up' AND intensity > 0
QUALIFY rank <= 3
