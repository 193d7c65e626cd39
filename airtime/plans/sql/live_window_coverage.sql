WITH
-- @common
, shown AS (
    SELECT asset_id, market_name, asset_source_start AS opens, asset_source_stop AS closes,
           greatest(start_utc, asset_source_start) AS s, least(stop_utc, asset_source_stop) AS e
    FROM det_all
    WHERE client_id = 20417 AND stop_utc > start_utc AND asset_source_stop > asset_source_start
      AND greatest(start_utc, asset_source_start) < least(stop_utc, asset_source_stop)
),
reached AS (
    SELECT *, max(e) OVER (PARTITION BY asset_id, market_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM shown
),
parts AS (
    SELECT *, greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(reach, s)))) AS fresh,
           greatest(0, epoch_us(s) - epoch_us(coalesce(reach, opens))) AS gap
    FROM reached
)
SELECT asset_id, market_name, (epoch_us(closes) - epoch_us(opens)) // 1000000 AS window_seconds, (sum(fresh) // 1000000)::BIGINT AS covered_seconds,
       greatest(max(gap), epoch_us(closes) - epoch_us(max(e))) // 1000000 AS longest_gap_seconds,
       sum(fresh)::DOUBLE / (epoch_us(closes) - epoch_us(opens)) AS coverage, min(s) AS first_covered_utc
FROM parts
GROUP BY asset_id, market_name, opens, closes
