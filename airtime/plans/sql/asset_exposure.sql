WITH
-- @common
SELECT asset_id, count(*) AS minutes, count(DISTINCT channel) AS channels,
       count(average_audience) AS minutes_with_audience,
       CASE WHEN count(average_audience) > 0
            THEN (((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)
       END AS viewer_hours,
       count(*) FILTER (WHERE is_live = 'LIVE') AS live_minutes,
       min(event_datetime) AS first_minute, max(event_datetime) AS last_minute
FROM model GROUP BY asset_id
