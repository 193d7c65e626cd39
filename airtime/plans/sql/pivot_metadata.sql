WITH
-- @common
SELECT o.asset_id, o.client_id, o.hit_processing_parameters_id, w.sports, w.disciplines, w.events,
       w.medal_ceremony, w.source_start, w.source_stop, o.last_changed_utc
FROM owned o JOIN wide w USING (asset_id)
