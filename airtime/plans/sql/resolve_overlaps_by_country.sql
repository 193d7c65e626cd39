WITH
-- @common
,
-- @range
SELECT * FROM (
    SELECT * FROM range_rows WHERE event_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, channel, event_datetime
                               ORDER BY viewer_seconds DESC NULLS LAST, client_hit_id) = 1
    UNION ALL
    SELECT * FROM range_rows WHERE event_datetime IS NULL)
WHERE NOT coalesce(local_stop = event_datetime, false)
