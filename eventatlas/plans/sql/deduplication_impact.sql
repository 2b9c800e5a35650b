-- uses: extract_events
WITH events AS (
    SELECT event_date, eventcode, actiongeo_lat, actiongeo_long, count(*) AS n, sum(score) AS total,
           first(score ORDER BY numsources DESC NULLS LAST, event_id) AS kept,
           first(score ORDER BY numsources DESC NULLS LAST, score) AS lowest,
           first(score ORDER BY numsources DESC NULLS LAST, score DESC) AS highest
    FROM (SELECT *, coalesce(nummentions * abs(goldsteinscale), 0) AS score FROM extract_events)
    WHERE actiongeo_lat BETWEEN -11 AND 6 AND actiongeo_long BETWEEN 95 AND 141
    GROUP BY ALL
)
SELECT date_trunc('week', event_date)::DATE AS week, left(eventcode, 2) AS family,
       sum(n)::BIGINT AS reports, count(*) AS events,
       sum(total) AS reported_intensity, sum(kept) AS kept_intensity,
       sum(lowest) AS lowest_intensity, sum(highest) AS highest_intensity
FROM events
GROUP BY ALL
