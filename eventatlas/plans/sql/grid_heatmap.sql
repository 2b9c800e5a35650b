-- uses: best_reports
SELECT cell_size, floor(actiongeo_long / cell_size)::INT AS cell_x,
       floor(actiongeo_lat / cell_size)::INT AS cell_y,
       count(nummentions * goldsteinscale) AS event_count,
       coalesce(sum(nummentions * abs(goldsteinscale)), 0) AS total_intensity
FROM (SELECT *, unnest([1, 0.25, 0.0625]::DOUBLE[]) AS cell_size FROM best_reports)
GROUP BY ALL
