WITH
-- @common
, figures AS (
    SELECT lower(rtrim(territory)) AS t, lower(rtrim(channel)) AS c, event_datetime AS m, max(average_audience)::DOUBLE AS figure
    FROM audience_history WHERE average_audience IS NOT NULL GROUP BY ALL
),
shown AS (
    SELECT DISTINCT d.client_id, d.sports, d.disciplines, d.events, f.t, f.c, f.m, f.figure
    FROM det_all d JOIN figures f ON f.t = lower(rtrim(d.country)) AND f.c = lower(rtrim(d.channel))
                                 AND f.m BETWEEN date_trunc('minute', d.local_start) AND date_trunc('minute', d.local_stop)
    WHERE d.client_id = 20417 AND hour(d.local_stop) * 60 + minute(d.local_stop) >= hour(d.local_start) * 60 + minute(d.local_start)
),
usual AS (
    SELECT s.t, s.c, s.m, median(f.figure) AS usual
    FROM (SELECT DISTINCT t, c, m FROM shown) s
    JOIN figures f ON f.t = s.t AND f.c = s.c
                  AND f.m IN (s.m - INTERVAL 7 DAY, s.m - INTERVAL 14 DAY, s.m - INTERVAL 21 DAY, s.m - INTERVAL 28 DAY)
    GROUP BY ALL
)
SELECT client_id, sports, disciplines, events, count(*) AS minutes, avg(figure) AS audience_avg, avg(usual) AS usual_avg,
       CASE WHEN avg(usual) <> 0 THEN avg(figure) / avg(usual) END AS uplift
FROM shown JOIN usual USING (t, c, m)
GROUP BY client_id, sports, disciplines, events
