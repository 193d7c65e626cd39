WITH
-- @common
SELECT 'hits_repeated_rows' AS check_name, (SELECT count(*) FROM client_hits)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM client_hits)) AS failing_rows
UNION ALL SELECT 'hits_corrected_ids', (SELECT count(*) FROM latest WHERE versions >= 2)
UNION ALL SELECT 'hits_null_stop', (SELECT count(*) FROM latest WHERE local_stop IS NULL)
UNION ALL SELECT 'hits_reversed', (SELECT count(*) FROM latest WHERE local_stop < local_start)
UNION ALL SELECT 'hits_unknown_asset', (SELECT count(*) FROM latest WHERE asset_id NOT IN (SELECT asset_id FROM assets))
UNION ALL SELECT 'hits_unknown_media',
    (SELECT count(*) FROM latest WHERE media_source_id NOT IN (SELECT media_id FROM media))
UNION ALL SELECT 'assets_unknown_parameters',
    (SELECT count(*) FROM assets WHERE hit_processing_parameters_id IS NOT NULL AND hit_processing_parameters_id
        NOT IN (SELECT hit_processing_parameters_id FROM hit_processing_parameters))
UNION ALL SELECT 'media_unknown_market',
    (SELECT count(*) FROM media WHERE market_id IS NOT NULL AND market_id NOT IN (SELECT market_id FROM markets))
UNION ALL SELECT 'values_repeated_rows', (SELECT count(*) FROM metadata_field_values)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM metadata_field_values))
UNION ALL SELECT 'audience_repeated_rows', (SELECT count(*) FROM audience)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM audience))
