WITH
-- @common
SELECT * FROM asset_rows
WHERE client_id = 20417
  AND asset_id IN (SELECT v.asset_id FROM metadata_field_values v JOIN metadata_fields f USING (metadata_field_id)
                   WHERE lower(rtrim(f.field_name)) = 'approval_status'
                     AND lower(rtrim(v.input_value)) = 'approved')
