-- uses: clean_events
WITH sites AS (
    SELECT coalesce(adm1_en, 'Unknown') AS province_name,
           regexp_extract(lower(sourceurl), '^[a-z]+://(?:www\.)?([^/:?#]+)', 1) AS outlet,
           sum(nummentions * abs(goldsteinscale)) AS intensity
    FROM clean_events JOIN (SELECT DISTINCT event_id, sourceurl FROM news_events) USING (event_id)
    GROUP BY ALL
)
SELECT province_name, count(*) AS outlets, first(outlet ORDER BY share DESC, outlet) AS top_outlet,
       max(share) AS top_share, 1 / sum(share * share) AS effective_outlets
FROM (SELECT *, intensity / sum(intensity) OVER (PARTITION BY province_name) AS share
      FROM sites WHERE outlet != '' AND intensity > 0)
GROUP BY province_name
