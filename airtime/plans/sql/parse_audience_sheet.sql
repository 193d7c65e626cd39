WITH
-- @sheets
SELECT * FROM parsed
