cells AS (
    SELECT workbook, sheet_row, modified_utc,
           regexp_replace(territory, '^\s+|\s+$', '', 'g') AS territory,
           regexp_replace(channel, '^\s+|\s+$', '', 'g') AS channel,
           regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
           regexp_replace(time_minute, '^\s+|\s+$', '', 'g') AS t,
           regexp_replace(average_audience, '^\s+|\s+$', '', 'g') AS aa,
           regexp_replace(tv_rating, '^\s+|\s+$', '', 'g') AS tv,
           regexp_replace(share, '^\s+|\s+$', '', 'g') AS sh
    FROM audience_sheet_rows WHERE sheet = 'Sheet1'
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y')::DATE
             WHEN regexp_full_match(d, '\d{1,7}') AND d::INTEGER <= 2958465 THEN DATE '1899-12-30' + d::INTEGER
        END AS day,
        CASE WHEN regexp_full_match(t, '\d{2}:\d{2}(:\d{2})?')
              AND split_part(t, ':', 1)::INTEGER < 24 AND split_part(t, ':', 2)::INTEGER < 60
              AND coalesce(nullif(split_part(t, ':', 3), '')::INTEGER, 0) < 60
             THEN split_part(t, ':', 1)::INTEGER * 3600 + split_part(t, ':', 2)::INTEGER * 60
                  + coalesce(nullif(split_part(t, ':', 3), '')::INTEGER, 0)
        END AS secs
    FROM cells
),
parsed AS (
SELECT workbook, sheet_row, modified_utc, territory, channel,
       day::TIMESTAMP + secs * INTERVAL 1 SECOND AS event_datetime,
       (day::TIMESTAMP + secs * INTERVAL 1 SECOND)::DATE AS event_date,
       CASE WHEN regexp_full_match(aa, '\d{1,14}(\.\d{0,4})?') THEN aa::DECIMAL(18,4) END AS average_audience,
       CASE WHEN regexp_full_match(tv, '\d{1,14}(\.\d{0,4})?') THEN tv::DECIMAL(18,4) END AS tv_rating,
       CASE WHEN regexp_full_match(sh, '\d{1,14}(\.\d{0,4})?') THEN sh::DECIMAL(18,4) END AS share
FROM typed
),
valid AS (
    SELECT * FROM parsed
    WHERE coalesce(length(territory), 0) > 0 AND coalesce(length(channel), 0) > 0 AND event_datetime IS NOT NULL
),
winners AS (
    SELECT upper(territory) AS territory, upper(channel) AS channel, event_datetime, event_date, average_audience,
           tv_rating, share, workbook, modified_utc
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY upper(territory), upper(channel), event_datetime
                               ORDER BY modified_utc DESC, workbook DESC, sheet_row DESC) = 1
)
