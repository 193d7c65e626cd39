WITH
-- @common
,
-- @pool
, kept AS (SELECT * FROM ranked WHERE rn = 1 AND NOT coalesce(local_stop = event_datetime, false)),
per AS (SELECT market_name, channel, event_datetime::DATE AS day, client_id, count(*) AS minutes FROM kept GROUP BY ALL)
SELECT market_name, channel, day, client_id, minutes,
       minutes::DOUBLE / sum(minutes) OVER (PARTITION BY market_name, channel, day) AS share
FROM per
