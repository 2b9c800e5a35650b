-- uses: district_summary, period_comparison
SELECT pcode, district, province, event_count, total_intensity,
       curr_intensity, prev_intensity, intensity_change
FROM (SELECT adm2_pcode AS pcode, adm2_en AS district, adm1_en AS province FROM district_boundaries)
FULL JOIN (
    SELECT pcode, sum(event_count)::BIGINT AS event_count, sum(total_intensity) AS total_intensity
    FROM district_summary GROUP BY pcode
) USING (pcode)
FULL JOIN period_comparison USING (pcode)
