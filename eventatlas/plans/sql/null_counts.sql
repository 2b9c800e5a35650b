-- uses: feed_rows
SELECT column_name, total_rows - present AS missing, total_rows
FROM (SELECT count(*) AS total_rows,
             count(COLUMNS(* EXCLUDE (event_date, arrival_date, located, in_box, monitored)))
      FROM feed_rows)
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
