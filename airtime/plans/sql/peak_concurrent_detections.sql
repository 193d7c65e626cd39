WITH
-- @common
, on_air AS (
    SELECT media_source_id, d::DATE AS day, greatest(local_start, d) AS s, least(local_stop, d + INTERVAL 1 DAY) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', local_start)::TIMESTAMP, date_trunc('day', local_stop)::TIMESTAMP, INTERVAL 1 DAY)) AS d
          FROM latest WHERE visible AND local_stop > local_start)
    WHERE greatest(local_start, d) < least(local_stop, d + INTERVAL 1 DAY)
),
moments AS (SELECT DISTINCT media_source_id, day, s AS t FROM on_air UNION SELECT DISTINCT media_source_id, day, e FROM on_air),
stretches AS (
    SELECT m.media_source_id, m.day, m.t, m.until, count(*) AS n
    FROM (SELECT *, lead(t) OVER (PARTITION BY media_source_id, day ORDER BY t) AS until FROM moments) m
    JOIN on_air o ON o.media_source_id = m.media_source_id AND o.day = m.day AND o.s <= m.t AND o.e > m.t
    WHERE m.until IS NOT NULL
    GROUP BY ALL
),
peaks AS (SELECT media_source_id, day, max(n) AS n, sum(epoch_us(until) - epoch_us(t)) AS total FROM stretches GROUP BY ALL)
SELECT p.media_source_id, p.day, p.n AS peak_detections, min(s.t) AS peak_start,
       (sum(epoch_us(s.until) - epoch_us(s.t)) // 1000000)::BIGINT AS peak_seconds, (any_value(p.total) // 1000000)::BIGINT AS on_air_seconds
FROM peaks p JOIN stretches s ON s.media_source_id = p.media_source_id AND s.day = p.day AND s.n = p.n
GROUP BY p.media_source_id, p.day, p.n
