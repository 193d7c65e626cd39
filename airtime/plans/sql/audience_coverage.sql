WITH
-- @common
SELECT market_name, channel, event_datetime::DATE AS day, count(*) AS minutes,
       count(average_audience) AS minutes_with_audience,
       count(average_audience)::DOUBLE / count(*) AS coverage
FROM model GROUP BY ALL
