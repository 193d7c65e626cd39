WITH
-- @common
SELECT d.*, d.local_start AS local_start_modified,
       d.local_start::DATE + INTERVAL '23:59:59' AS local_stop_modified, NULL::TIMESTAMP AS modified_at
FROM det_all d WHERE d.client_id = 20417 AND d.local_stop::DATE = d.local_start::DATE + 1
UNION ALL
SELECT d.*, d.local_stop::DATE::TIMESTAMP AS local_start_modified, d.local_stop AS local_stop_modified,
       NULL::TIMESTAMP AS modified_at
FROM det_all d WHERE d.client_id = 20417 AND d.local_stop::DATE = d.local_start::DATE + 1
