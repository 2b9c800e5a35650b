WITH labels AS (
    SELECT adm2_pcode, adm2_en, adm1_en, count(*) AS row_count
    FROM district_events WHERE adm2_pcode IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT * FROM labels SEMI JOIN district_boundaries USING (adm2_pcode)
)
SELECT adm2_pcode, adm2_en, adm1_en, issue, row_count
FROM (
    SELECT *, 'unlisted_code' AS issue FROM labels ANTI JOIN district_boundaries USING (adm2_pcode)
    UNION ALL
    SELECT *, 'other_name' FROM listed ANTI JOIN district_boundaries USING (adm2_pcode, adm2_en)
    UNION ALL
    SELECT *, 'other_province' FROM listed ANTI JOIN district_boundaries USING (adm2_pcode, adm1_en)
    UNION ALL
    SELECT *, 'shared_name' FROM labels
    WHERE adm2_en IN (SELECT adm2_en FROM labels GROUP BY 1 HAVING count(DISTINCT adm2_pcode) > 1)
)
