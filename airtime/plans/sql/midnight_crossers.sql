WITH
-- @common
SELECT client_hit_id, local_start, local_stop, (local_stop::DATE - local_start::DATE)::INTEGER AS days_spanned,
       (local_stop::DATE - local_start::DATE) = 1 AS split
FROM det_all WHERE client_id = 20417 AND local_stop::DATE > local_start::DATE
