WITH
-- @common
SELECT * FROM det_all WHERE client_id = 20417
