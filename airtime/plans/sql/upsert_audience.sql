WITH
-- @sheets
, stored AS (
    SELECT upper(rtrim(territory)) AS territory, upper(rtrim(channel)) AS channel, event_datetime,
           average_audience, tv_rating, share
    FROM audience
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(territory)), upper(rtrim(channel)), event_datetime
                               ORDER BY average_audience DESC NULLS LAST, tv_rating DESC NULLS LAST,
                                        share DESC NULLS LAST) = 1
), fresh AS (
    SELECT upper(rtrim(territory)) AS territory, upper(rtrim(channel)) AS channel, event_datetime,
           average_audience, tv_rating, share
    FROM winners
)
SELECT territory, channel, event_datetime, event_datetime::DATE AS event_date, average_audience, tv_rating, share
FROM (SELECT s.* FROM stored s ANTI JOIN fresh f USING (territory, channel, event_datetime)
      UNION ALL SELECT * FROM fresh)
