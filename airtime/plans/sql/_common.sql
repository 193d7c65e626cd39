latest AS (
    SELECT h.*, v.versions
    FROM (SELECT * FROM client_hits
          QUALIFY row_number() OVER (PARTITION BY client_hit_id ORDER BY inserted_utc DESC) = 1) h
    JOIN (SELECT client_hit_id, count(DISTINCT inserted_utc) AS versions FROM client_hits GROUP BY 1) v
      USING (client_hit_id)
),
owned AS (
    SELECT a.asset_id, a.hit_processing_parameters_id, a.last_changed_utc, p.client_id
    FROM assets a JOIN hit_processing_parameters p USING (hit_processing_parameters_id)
    WHERE p.client_id IS NOT NULL
),
chain AS (
    SELECT m.media_id, m.country, m.media, k.market_name, r.region_name
    FROM media m JOIN markets k ON k.market_id = m.market_id JOIN regions r ON r.region_id = k.region_id
),
lineage AS (
    SELECT l.client_hit_id, o.client_id, o.hit_processing_parameters_id, l.asset_id, c.media_id, c.country,
           c.market_name, c.region_name, c.media, l.local_start, l.local_stop, l.start_utc, l.stop_utc, l.visible
    FROM latest l JOIN owned o ON o.asset_id = l.asset_id JOIN chain c ON c.media_id = l.media_source_id
),
wide AS (
    SELECT v.asset_id,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'sports') AS sports,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'disciplines') AS disciplines,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'events') AS events,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'medal_ceremony') AS medal_ceremony,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'source_start') AS source_start,
           max(v.input_value) FILTER (WHERE lower(rtrim(f.field_name)) = 'source_stop') AS source_stop
    FROM metadata_field_values v JOIN metadata_fields f USING (metadata_field_id)
    GROUP BY v.asset_id
),
asset_rows AS (
    SELECT o.asset_id, o.client_id, o.hit_processing_parameters_id, w.sports, w.disciplines, w.events,
           w.medal_ceremony,
           CASE WHEN regexp_full_match(w.source_start, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(w.source_start, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS source_start,
           CASE WHEN regexp_full_match(w.source_stop, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(w.source_stop, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS source_stop,
           o.last_changed_utc, TIMESTAMP '2028-08-10 00:00:00' AS created_at
    FROM owned o JOIN wide w USING (asset_id)
),
det_all AS (
    SELECT h.client_hit_id, h.client_id, h.asset_id, h.media_id, h.country, h.market_name, h.region_name,
           h.media AS channel, h.local_start, h.local_stop, h.start_utc, h.stop_utc,
           a.sports, a.disciplines, a.events,
           CASE WHEN lower(rtrim(a.medal_ceremony)) IN ('no', '') THEN 'Non-Medal'
                WHEN lower(rtrim(a.medal_ceremony)) = 'yes' THEN 'Medal'
                ELSE a.medal_ceremony END AS medal_ceremony,
           a.source_start AS asset_source_start, a.source_stop AS asset_source_stop,
           CASE WHEN h.local_start::TIME > TIME '19:00:00' AND h.local_start::TIME < TIME '22:59:00'
                THEN 'Prime' ELSE 'Non-Prime' END AS is_prime,
           CASE WHEN h.start_utc > a.source_start AND h.stop_utc < a.source_stop + INTERVAL 5 SECOND
                THEN 'LIVE' ELSE 'OTHER' END AS is_live,
           TIMESTAMP '2028-08-10 00:00:00' AS created_at
    FROM lineage h JOIN asset_rows a ON a.asset_id = h.asset_id AND a.client_id = h.client_id
    WHERE h.visible
),
pieces_all AS (
    SELECT d.* REPLACE (d.local_start AS local_start, d.local_stop AS local_stop)
    FROM det_all d
    WHERE NOT coalesce(d.local_stop::DATE = d.local_start::DATE + 1, false)
    UNION ALL
    SELECT d.* REPLACE (d.local_start AS local_start, d.local_start::DATE + INTERVAL '23:59:59' AS local_stop)
    FROM det_all d WHERE d.local_stop::DATE = d.local_start::DATE + 1
    UNION ALL
    SELECT d.* REPLACE (d.local_stop::DATE::TIMESTAMP AS local_start, d.local_stop AS local_stop)
    FROM det_all d WHERE d.local_stop::DATE = d.local_start::DATE + 1
),
spine AS (SELECT range AS mod FROM range(1440)),
expanded_all AS (
    SELECT p.* EXCLUDE (media_id, created_at),
           p.local_start::DATE::TIMESTAMP + s.mod * INTERVAL 1 MINUTE AS event_datetime
    FROM pieces_all p JOIN spine s
      ON s.mod >= hour(p.local_start) * 60 + minute(p.local_start)
     AND s.mod <= hour(p.local_stop) * 60 + minute(p.local_stop)
),
cmap AS (SELECT lower(rtrim(detections_country_name)) AS k, mapping_country_name, audience_country_name
         FROM country_mapping),
chmap AS (SELECT lower(rtrim(detections_channel_name)) AS k, mapping_channel_name, audience_channel_name
          FROM channel_mapping),
aud AS (
    SELECT DISTINCT lower(rtrim(territory)) AS t, lower(rtrim(channel)) AS c, event_datetime AS a_minute,
           event_date, average_audience, tv_rating, share
    FROM audience
),
attached_all AS (
    SELECT x.client_hit_id, x.client_id, x.asset_id, x.country, cm.mapping_country_name AS market_name,
           x.region_name, ch.mapping_channel_name AS channel, x.market_name AS raw_market, x.channel AS raw_channel,
           x.local_start, x.local_stop, x.start_utc, x.stop_utc, x.sports, x.disciplines, x.events,
           x.medal_ceremony, x.asset_source_start, x.asset_source_stop, x.is_prime, x.is_live, x.event_datetime,
           CASE WHEN date_trunc('minute', x.local_start) = date_trunc('minute', x.local_stop)
                    THEN floor(epoch(x.local_stop))::BIGINT - floor(epoch(x.local_start))::BIGINT
                WHEN a.a_minute IS NOT NULL AND x.local_stop < a.a_minute + INTERVAL 1 MINUTE
                    THEN second(x.local_stop)::BIGINT
                WHEN a.a_minute IS NOT NULL AND date_trunc('minute', x.local_start) = a.a_minute
                    THEN floor(epoch(a.a_minute))::BIGINT + 60 - floor(epoch(x.local_start))::BIGINT
                ELSE 60 END AS detection_seconds,
           CASE WHEN date_trunc('minute', x.local_start) = date_trunc('minute', x.local_stop)
                    THEN floor(epoch(x.local_stop))::BIGINT - floor(epoch(x.local_start))::BIGINT
                WHEN x.local_stop < x.event_datetime + INTERVAL 1 MINUTE THEN second(x.local_stop)::BIGINT
                WHEN date_trunc('minute', x.local_start) = x.event_datetime
                    THEN floor(epoch(x.event_datetime))::BIGINT + 60 - floor(epoch(x.local_start))::BIGINT
                ELSE 60 END AS exact_seconds,
           a.average_audience, a.tv_rating, a.share, a.event_date
    FROM expanded_all x
    LEFT JOIN cmap cm ON cm.k = lower(rtrim(x.market_name))
    LEFT JOIN chmap ch ON ch.k = lower(rtrim(x.channel))
    LEFT JOIN aud a ON a.t = lower(rtrim(cm.audience_country_name)) AND a.c = lower(rtrim(ch.audience_channel_name))
                   AND a.a_minute = x.event_datetime
),
attached AS (
    SELECT * EXCLUDE (raw_market, raw_channel, exact_seconds) FROM attached_all WHERE client_id = 20417
),
model AS (
    SELECT * FROM (
        SELECT * FROM attached
        QUALIFY row_number() OVER (PARTITION BY market_name, channel, event_datetime
                                   ORDER BY detection_seconds DESC, client_id, client_hit_id) = 1)
    WHERE NOT coalesce(local_stop = event_datetime, false)
),
allowed AS (
    SELECT DISTINCT lower(rtrim(ch.mapping_channel_name)) AS k
    FROM media m JOIN chmap ch ON ch.k = lower(rtrim(m.media)) WHERE m.media_id IN (301, 302)
),
report_rows AS (
    SELECT * FROM model
    WHERE lower(rtrim(channel)) IN (SELECT k FROM allowed)
      AND lower(rtrim(medal_ceremony)) IN ('medal', 'non-medal')
),
report_rows_all AS (
    SELECT * FROM model WHERE lower(rtrim(medal_ceremony)) IN ('medal', 'non-medal')
)
