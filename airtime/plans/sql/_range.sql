ranged AS (
    SELECT d.* EXCLUDE (media_id, created_at), a.a_minute AS event_datetime, a.average_audience, a.tv_rating,
           a.share, a.event_date
    FROM (SELECT * FROM det_all WHERE client_id = 20417) d
    LEFT JOIN aud a ON a.t = lower(rtrim(d.country)) AND a.c = lower(rtrim(d.channel))
                   AND a.a_minute >= date_trunc('minute', d.local_start)
                   AND a.a_minute <= date_trunc('minute', d.local_stop)
),
ranged_secs AS (
    SELECT *,
           CASE WHEN date_trunc('minute', local_start) = date_trunc('minute', local_stop)
                    THEN floor(epoch(local_stop))::BIGINT - floor(epoch(local_start))::BIGINT
                WHEN event_datetime IS NOT NULL AND local_stop < event_datetime + INTERVAL 1 MINUTE
                    THEN second(local_stop)::BIGINT
                WHEN event_datetime IS NOT NULL AND date_trunc('minute', local_start) = event_datetime
                    THEN floor(epoch(event_datetime))::BIGINT + 60 - floor(epoch(local_start))::BIGINT
                WHEN event_datetime IS NULL THEN floor(epoch(local_stop))::BIGINT - floor(epoch(local_start))::BIGINT
                ELSE 60 END AS viewer_seconds
    FROM ranged
),
range_rows AS (
    SELECT *, CASE WHEN average_audience IS NOT NULL AND event_datetime IS NOT NULL THEN viewer_seconds END
               AS viewer_seconds_with_audience
    FROM ranged_secs
)
