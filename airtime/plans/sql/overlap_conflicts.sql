WITH
-- @common
,
-- @pool
SELECT r.market_name, r.channel, r.event_datetime, r.group_rows AS competing_rows,
       (SELECT count(DISTINCT p.client_id) FROM pool p
        WHERE p.market_name IS NOT DISTINCT FROM r.market_name AND p.channel IS NOT DISTINCT FROM r.channel
          AND p.event_datetime = r.event_datetime) AS competing_clients,
       r.client_id AS winner_client_id, r.client_hit_id AS winner_client_hit_id
FROM ranked r WHERE r.rn = 1 AND r.group_rows >= 2
