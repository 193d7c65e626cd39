WITH
-- @common
SELECT client_hit_id, asset_id, media_source_id, local_start, local_stop, start_utc, stop_utc, visible,
       inserted_utc, versions::BIGINT AS versions
FROM latest
