SELECT upper(rtrim(territory)) AS territory, upper(rtrim(channel)) AS channel, event_datetime::DATE AS day,
       count(DISTINCT event_datetime) AS minutes_present,
       1440 - count(DISTINCT event_datetime) AS minutes_missing,
       count(*) - count(DISTINCT (territory, channel, event_datetime, event_date, average_audience, tv_rating, share))
           AS repeated_rows
FROM audience GROUP BY 1, 2, 3
