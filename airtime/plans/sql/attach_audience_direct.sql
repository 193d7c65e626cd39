WITH
-- @common
,
-- @direct
SELECT * FROM direct
