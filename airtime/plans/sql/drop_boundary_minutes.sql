WITH
-- @common
SELECT * FROM attached WHERE NOT coalesce(local_stop = event_datetime, false)
