WITH
-- @common
SELECT client_hit_id, client_id, hit_processing_parameters_id, asset_id, media_id, country, market_name,
       region_name, media, local_start, local_stop, start_utc, stop_utc,
       TIMESTAMP '2028-08-10 00:00:00' AS created_at
FROM lineage WHERE client_id = 20417 AND visible
