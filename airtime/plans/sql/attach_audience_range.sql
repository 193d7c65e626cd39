WITH
-- @common
,
-- @range
SELECT * FROM range_rows
