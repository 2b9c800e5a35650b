-- uses: district_summary
SELECT measure,
       row_number() OVER (PARTITION BY measure
                          ORDER BY value DESC, district_name, pcode, province_name)::INT AS rank,
       district_name, province_name, value
FROM (SELECT *, 'count' AS measure, event_count::DOUBLE AS value FROM district_summary
      UNION ALL
      SELECT *, 'intensity', total_intensity FROM district_summary)
QUALIFY rank <= 25
