WITH vals AS (
    SELECT v.asset_id, lower(rtrim(f.field_name)) AS f, v.input_value
    FROM metadata_field_values v JOIN metadata_fields f USING (metadata_field_id)
    WHERE lower(rtrim(f.field_name)) IN ('sports', 'disciplines', 'events', 'medal_ceremony', 'source_start',
                                         'source_stop')
), per_attr AS (
    SELECT asset_id, f, count(DISTINCT input_value) AS n,
           bool_or(f IN ('source_start', 'source_stop') AND input_value IS NOT NULL
                   AND NOT coalesce(regexp_full_match(input_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                                    AND try_strptime(replace(input_value, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL,
                                    false)) AS bad_time,
           bool_or(f = 'medal_ceremony' AND lower(rtrim(input_value)) NOT IN ('yes', 'no', '')) AS bad_medal
    FROM vals GROUP BY ALL
), per_asset AS (
    SELECT a.asset_id,
           (6 - count(*) FILTER (WHERE p.n > 0))::INTEGER AS missing_fields,
           (count(*) FILTER (WHERE p.n >= 2))::INTEGER AS multi_valued_fields,
           coalesce(bool_or(p.bad_time), false) AS bad_source_time,
           coalesce(bool_or(p.bad_medal), false) AS unknown_medal
    FROM assets a LEFT JOIN per_attr p USING (asset_id)
    GROUP BY a.asset_id
)
SELECT * FROM per_asset
WHERE missing_fields > 0 OR multi_valued_fields > 0 OR bad_source_time OR unknown_medal
