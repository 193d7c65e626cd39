direct AS (
    SELECT x.client_hit_id, x.client_id, x.asset_id, x.country, x.market_name, x.region_name, x.channel,
           x.local_start, x.local_stop, x.start_utc, x.stop_utc, x.sports, x.disciplines, x.events,
           x.medal_ceremony, x.asset_source_start, x.asset_source_stop, x.is_prime, x.is_live, x.event_datetime,
           CASE WHEN date_trunc('minute', x.local_start) = date_trunc('minute', x.local_stop)
                    THEN floor(epoch(x.local_stop))::BIGINT - floor(epoch(x.local_start))::BIGINT
                WHEN a.a_minute IS NOT NULL AND x.local_stop < a.a_minute + INTERVAL 1 MINUTE
                    THEN second(x.local_stop)::BIGINT
                WHEN a.a_minute IS NOT NULL AND date_trunc('minute', x.local_start) = a.a_minute
                    THEN floor(epoch(a.a_minute))::BIGINT + 60 - floor(epoch(x.local_start))::BIGINT
                ELSE 60 END AS detection_seconds,
           a.average_audience, a.tv_rating, a.share, a.event_date
    FROM (SELECT d.* EXCLUDE (media_id, created_at),
                 d.local_start::DATE::TIMESTAMP + s.mod * INTERVAL 1 MINUTE AS event_datetime
          FROM det_all d JOIN spine s
            ON s.mod >= hour(d.local_start) * 60 + minute(d.local_start)
           AND s.mod <= hour(d.local_stop) * 60 + minute(d.local_stop)
          WHERE d.client_id = 20417) x
    LEFT JOIN aud a ON a.t = lower(rtrim(x.market_name)) AND a.c = lower(rtrim(x.channel))
                   AND a.a_minute = x.event_datetime
)
