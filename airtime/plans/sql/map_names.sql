WITH
-- @common
SELECT m.media_id, m.media, k.market_name, cm.mapping_country_name, cm.audience_country_name,
       ch.mapping_channel_name, ch.audience_channel_name
FROM media m JOIN markets k ON k.market_id = m.market_id
LEFT JOIN cmap cm ON cm.k = lower(rtrim(k.market_name))
LEFT JOIN chmap ch ON ch.k = lower(rtrim(m.media))
