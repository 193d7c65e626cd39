WITH
-- @common
, h AS (
    SELECT asset_id, media_source_id, local_start, local_stop,
           max(local_stop) OVER (PARTITION BY asset_id, media_source_id ORDER BY local_start, local_stop
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM latest
    WHERE visible AND local_start IS NOT NULL AND local_stop IS NOT NULL AND local_stop >= local_start
), s AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR local_start > reach + INTERVAL 60 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id, media_source_id ORDER BY local_start, local_stop
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM h
)
SELECT asset_id, media_source_id, min(local_start) AS session_start, max(local_stop) AS session_stop,
       count(*) AS hits,
       floor((epoch_us(max(local_stop)) - epoch_us(min(local_start))) / 1000000)::BIGINT AS session_seconds
FROM s GROUP BY asset_id, media_source_id, sid
