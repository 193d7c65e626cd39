pool AS (SELECT * EXCLUDE (raw_market, raw_channel, exact_seconds) FROM attached_all),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market_name, channel, event_datetime
                                 ORDER BY detection_seconds DESC, client_id, client_hit_id) AS rn,
           count(*) OVER (PARTITION BY market_name, channel, event_datetime) AS group_rows
    FROM pool
)
