SELECT workbook, sheet_row,
       concat_ws(',', '"' || replace(replace(coalesce(id, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(territory, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(channel, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(date, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(time_minute, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(average_audience, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(tv_rating, ''), '\', '\\'), '"', '\"') || '"',
                 '"' || replace(replace(coalesce(share, ''), '\', '\\'), '"', '\"') || '"') AS line
FROM audience_sheet_rows WHERE sheet = 'Sheet1'
