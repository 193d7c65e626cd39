WITH
-- @common
SELECT * EXCLUDE (raw_market, raw_channel, exact_seconds) REPLACE (exact_seconds AS detection_seconds)
FROM attached_all
WHERE client_id = 20417 AND NOT coalesce(local_stop = event_datetime, false)
QUALIFY row_number() OVER (PARTITION BY market_name, channel, event_datetime
                           ORDER BY exact_seconds DESC, client_id, client_hit_id) = 1
