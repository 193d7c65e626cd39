WITH
-- @common
, totals AS (
    SELECT m.client_id, m.sports, m.disciplines, m.events,
           date_trunc('minute', m.event_datetime - (h.local_start - h.start_utc)) AS utc,
           sum(m.average_audience) AS total, count(*) AS n
    FROM model m JOIN lineage h ON h.client_hit_id = m.client_hit_id
    WHERE m.average_audience IS NOT NULL AND h.start_utc IS NOT NULL
    GROUP BY ALL
)
SELECT client_id, sports, disciplines, events, utc AS peak_utc, total::DECIMAL(28,4) AS peak_audience, n AS channels_at_peak
FROM totals
QUALIFY row_number() OVER (PARTITION BY client_id, sports, disciplines, events ORDER BY total DESC, utc) = 1
