WITH
-- @common
SELECT 'market' AS kind, market_name AS name, count(*) AS hits FROM lineage
WHERE visible AND NOT EXISTS (SELECT 1 FROM cmap WHERE cmap.k = lower(rtrim(lineage.market_name)))
GROUP BY market_name
UNION ALL
SELECT 'channel', media, count(*) FROM lineage
WHERE visible AND NOT EXISTS (SELECT 1 FROM chmap WHERE chmap.k = lower(rtrim(lineage.media)))
GROUP BY media
