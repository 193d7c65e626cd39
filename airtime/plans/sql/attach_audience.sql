WITH
-- @common
SELECT * FROM attached
