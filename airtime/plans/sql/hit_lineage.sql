WITH
-- @common
SELECT * FROM lineage
