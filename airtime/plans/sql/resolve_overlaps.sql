WITH
-- @common
SELECT * EXCLUDE (raw_market, raw_channel, exact_seconds) FROM attached_all
WHERE client_id IN (20417, 20533)
QUALIFY row_number() OVER (PARTITION BY market_name, channel, event_datetime
                           ORDER BY detection_seconds DESC, client_id, client_hit_id) = 1
