WITH
-- @sheets
SELECT r.workbook, r.modified_utc, r.rows, coalesce(q.n, 0) AS quarantined, coalesce(w.n, 0) AS winning
FROM (SELECT workbook, max(modified_utc) AS modified_utc, count(*) AS rows FROM audience_sheet_rows
      WHERE sheet = 'Sheet1' GROUP BY workbook) r
LEFT JOIN (SELECT workbook, count(*) AS n FROM parsed
           WHERE NOT (coalesce(length(territory), 0) > 0 AND coalesce(length(channel), 0) > 0
                      AND event_datetime IS NOT NULL) GROUP BY workbook) q USING (workbook)
LEFT JOIN (SELECT workbook, count(*) AS n FROM winners GROUP BY workbook) w USING (workbook)
