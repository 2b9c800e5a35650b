-- uses: period_comparison
SELECT *,
       CASE WHEN curr_rank <= 25 AND prev_rank <= 25 THEN 'stayed'
            WHEN curr_rank <= 25 THEN 'entered' ELSE 'left' END AS movement,
       prev_rank - curr_rank AS places_gained
FROM (
    SELECT pcode, curr_intensity, prev_intensity,
           CASE WHEN curr_intensity > 0
                THEN row_number() OVER (ORDER BY curr_intensity DESC, pcode) END::INT AS curr_rank,
           CASE WHEN prev_intensity > 0
                THEN row_number() OVER (ORDER BY prev_intensity DESC, pcode) END::INT AS prev_rank
    FROM period_comparison
)
WHERE curr_rank <= 25 OR prev_rank <= 25
