WITH
-- @common
SELECT * FROM asset_rows WHERE client_id = 20417
