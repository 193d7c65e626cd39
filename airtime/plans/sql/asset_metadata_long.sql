WITH
-- @common
SELECT DISTINCT v.asset_id, o.client_id, o.hit_processing_parameters_id, v.metadata_field_id, f.field_name,
       v.input_value, o.last_changed_utc
FROM metadata_field_values v JOIN metadata_fields f USING (metadata_field_id)
JOIN owned o ON o.asset_id = v.asset_id
WHERE o.client_id = 20417
