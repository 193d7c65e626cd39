WITH
-- @common
,
-- @pool
SELECT w.client_id AS winner_client_id, l.client_id AS evicted_client_id, count(*) AS minutes
FROM ranked l JOIN ranked w
  ON w.rn = 1 AND w.market_name IS NOT DISTINCT FROM l.market_name AND w.channel IS NOT DISTINCT FROM l.channel
 AND w.event_datetime = l.event_datetime
WHERE l.rn > 1 AND l.client_id <> w.client_id
GROUP BY 1, 2
