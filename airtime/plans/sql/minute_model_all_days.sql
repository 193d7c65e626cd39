WITH
-- @common
, multi AS (
    SELECT d.*, g.day
    FROM (SELECT * FROM det_all WHERE client_id = 20417) d,
         LATERAL (SELECT unnest(generate_series(d.local_start::DATE, d.local_stop::DATE, INTERVAL 1 DAY))::DATE AS day) g
    WHERE d.local_start IS NOT NULL AND d.local_stop IS NOT NULL AND d.local_start <= d.local_stop
      AND d.local_stop::DATE > d.local_start::DATE
), day_pieces AS (
    SELECT * EXCLUDE (day) REPLACE (
               CASE WHEN day = local_start::DATE THEN local_start ELSE day::TIMESTAMP END AS local_start,
               CASE WHEN day = local_stop::DATE THEN local_stop ELSE day + INTERVAL '23:59:59' END AS local_stop)
    FROM multi
    UNION ALL
    SELECT * FROM det_all
    WHERE client_id = 20417
      AND NOT coalesce(local_start <= local_stop AND local_stop::DATE > local_start::DATE, false)
), day_minutes AS (
    SELECT p.* EXCLUDE (media_id, created_at),
           p.local_start::DATE::TIMESTAMP + s.mod * INTERVAL 1 MINUTE AS event_datetime
    FROM day_pieces p JOIN spine s
      ON s.mod >= hour(p.local_start) * 60 + minute(p.local_start)
     AND s.mod <= hour(p.local_stop) * 60 + minute(p.local_stop)
), day_attached AS (
    SELECT x.client_hit_id, x.client_id, x.asset_id, x.country, cm.mapping_country_name AS market_name,
           x.region_name, ch.mapping_channel_name AS channel, x.local_start, x.local_stop, x.start_utc, x.stop_utc,
           x.sports, x.disciplines, x.events, x.medal_ceremony, x.asset_source_start, x.asset_source_stop,
           x.is_prime, x.is_live, x.event_datetime,
           CASE WHEN date_trunc('minute', x.local_start) = date_trunc('minute', x.local_stop)
                    THEN floor(epoch(x.local_stop))::BIGINT - floor(epoch(x.local_start))::BIGINT
                WHEN a.a_minute IS NOT NULL AND x.local_stop < a.a_minute + INTERVAL 1 MINUTE
                    THEN second(x.local_stop)::BIGINT
                WHEN a.a_minute IS NOT NULL AND date_trunc('minute', x.local_start) = a.a_minute
                    THEN floor(epoch(a.a_minute))::BIGINT + 60 - floor(epoch(x.local_start))::BIGINT
                ELSE 60 END AS detection_seconds,
           a.average_audience, a.tv_rating, a.share, a.event_date
    FROM day_minutes x
    LEFT JOIN cmap cm ON cm.k = lower(rtrim(x.market_name))
    LEFT JOIN chmap ch ON ch.k = lower(rtrim(x.channel))
    LEFT JOIN aud a ON a.t = lower(rtrim(cm.audience_country_name)) AND a.c = lower(rtrim(ch.audience_channel_name))
                   AND a.a_minute = x.event_datetime
)
SELECT * FROM (
    SELECT * FROM day_attached
    QUALIFY row_number() OVER (PARTITION BY market_name, channel, event_datetime
                               ORDER BY detection_seconds DESC, client_id, client_hit_id) = 1)
WHERE NOT coalesce(local_stop = event_datetime, false)
