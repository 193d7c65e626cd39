WITH
-- @common
SELECT l.client_hit_id, l.asset_id, l.media_source_id, l.local_start, l.local_stop, l.start_utc, l.stop_utc,
       l.visible, l.inserted_utc
FROM latest l
WHERE l.visible AND l.asset_id IN (SELECT asset_id FROM owned WHERE client_id = 20417)
