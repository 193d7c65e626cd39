WITH
-- @common
SELECT * FROM expanded_all WHERE client_id = 20417
