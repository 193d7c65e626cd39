SELECT territory, channel, day, event_datetime, average_audience, share FROM (
    SELECT upper(rtrim(territory)) AS territory, upper(rtrim(channel)) AS channel, event_datetime::DATE AS day,
           event_datetime, average_audience, share
    FROM audience WHERE average_audience IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(territory)), upper(rtrim(channel)), event_datetime::DATE
                               ORDER BY average_audience DESC, event_datetime, share) = 1)
