WITH
-- @common
SELECT * FROM (
    SELECT * EXCLUDE (raw_market, raw_channel, exact_seconds)
           REPLACE (coalesce(market_name, raw_market) AS market_name, coalesce(channel, raw_channel) AS channel)
    FROM attached_all WHERE client_id = 20417
    QUALIFY row_number() OVER (PARTITION BY coalesce(market_name, raw_market), coalesce(channel, raw_channel),
                                            event_datetime
                               ORDER BY detection_seconds DESC, client_id, client_hit_id) = 1)
WHERE NOT coalesce(local_stop = event_datetime, false)
