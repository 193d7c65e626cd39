WITH
-- @common
SELECT client_hit_id, media_source_id, coalesce(stop_utc, start_utc) AS reference_utc, inserted_utc,
       floor((epoch_us(inserted_utc) - epoch_us(coalesce(stop_utc, start_utc))) / 1000000)::BIGINT AS delay_seconds
FROM latest
WHERE coalesce(stop_utc, start_utc) IS NOT NULL
  AND epoch_us(inserted_utc) - epoch_us(coalesce(stop_utc, start_utc)) > 86400000000
