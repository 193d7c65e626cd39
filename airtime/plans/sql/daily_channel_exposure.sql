WITH
-- @common
SELECT client_id, market_name, channel, event_datetime::DATE AS day, count(*) AS minutes,
       count(average_audience) AS minutes_with_audience,
       CASE WHEN count(average_audience) > 0
            THEN (((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)
       END AS viewer_hours,
       max(average_audience) AS peak_audience,
       count(*) FILTER (WHERE is_live = 'LIVE') AS live_minutes,
       count(*) FILTER (WHERE is_prime = 'Prime') AS prime_minutes
FROM model GROUP BY ALL
