WITH
-- @common
SELECT 3 AS level, client_id, market_name, channel, sports, disciplines, events, is_prime, is_live, medal_ceremony, hours_sum::DECIMAL(18,2) AS hours_sum, audience_avg::DECIMAL(18,2) AS audience_avg, audience_max::DECIMAL(18,4) AS audience_max, viewer_hours_sum::DECIMAL(18,2) AS viewer_hours_sum, hours_with_audience_sum::DECIMAL(18,2) AS hours_with_audience_sum, share_avg::DECIMAL(18,2) AS share_avg FROM (SELECT client_id, market_name, channel, sports, disciplines, events, is_prime, is_live, medal_ceremony, ((200 * count(*) + 60) // 120)::DECIMAL(18,0) * 0.01 AS hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 100 * count(average_audience)) // (200 * count(average_audience)))::DECIMAL(18,0) * 0.01 END AS audience_avg,
       max(average_audience) AS audience_max,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01 END AS viewer_hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((200 * count(average_audience) + 60) // 120)::DECIMAL(18,0) * 0.01 END AS hours_with_audience_sum,
       CASE WHEN count(share) > 0 THEN ((2 * sum((share * 10000)::HUGEINT) + 100 * count(share)) // (200 * count(share)))::DECIMAL(18,0) * 0.01 END AS share_avg FROM report_rows GROUP BY client_id, market_name, channel, sports, disciplines, events, is_prime, is_live, medal_ceremony)
UNION ALL
SELECT 2 AS level, client_id, market_name, channel, sports, disciplines, NULL::VARCHAR AS events, is_prime, is_live, medal_ceremony, hours_sum::DECIMAL(18,2) AS hours_sum, audience_avg::DECIMAL(18,2) AS audience_avg, audience_max::DECIMAL(18,4) AS audience_max, viewer_hours_sum::DECIMAL(18,2) AS viewer_hours_sum, hours_with_audience_sum::DECIMAL(18,2) AS hours_with_audience_sum, share_avg::DECIMAL(18,2) AS share_avg FROM (SELECT client_id, market_name, channel, sports, disciplines, is_prime, is_live, medal_ceremony, ((200 * count(*) + 60) // 120)::DECIMAL(18,0) * 0.01 AS hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 100 * count(average_audience)) // (200 * count(average_audience)))::DECIMAL(18,0) * 0.01 END AS audience_avg,
       max(average_audience) AS audience_max,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01 END AS viewer_hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((200 * count(average_audience) + 60) // 120)::DECIMAL(18,0) * 0.01 END AS hours_with_audience_sum,
       CASE WHEN count(share) > 0 THEN ((2 * sum((share * 10000)::HUGEINT) + 100 * count(share)) // (200 * count(share)))::DECIMAL(18,0) * 0.01 END AS share_avg FROM report_rows GROUP BY client_id, market_name, channel, sports, disciplines, is_prime, is_live, medal_ceremony)
UNION ALL
SELECT 1 AS level, client_id, market_name, channel, sports, NULL::VARCHAR AS disciplines, NULL::VARCHAR AS events, is_prime, is_live, medal_ceremony, hours_sum::DECIMAL(18,2) AS hours_sum, audience_avg::DECIMAL(18,2) AS audience_avg, audience_max::DECIMAL(18,4) AS audience_max, viewer_hours_sum::DECIMAL(18,2) AS viewer_hours_sum, hours_with_audience_sum::DECIMAL(18,2) AS hours_with_audience_sum, share_avg::DECIMAL(18,2) AS share_avg FROM (SELECT client_id, market_name, channel, sports, is_prime, is_live, medal_ceremony, ((200 * count(*) + 60) // 120)::DECIMAL(18,0) * 0.01 AS hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 100 * count(average_audience)) // (200 * count(average_audience)))::DECIMAL(18,0) * 0.01 END AS audience_avg,
       max(average_audience) AS audience_max,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01 END AS viewer_hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((200 * count(average_audience) + 60) // 120)::DECIMAL(18,0) * 0.01 END AS hours_with_audience_sum,
       CASE WHEN count(share) > 0 THEN ((2 * sum((share * 10000)::HUGEINT) + 100 * count(share)) // (200 * count(share)))::DECIMAL(18,0) * 0.01 END AS share_avg FROM report_rows GROUP BY client_id, market_name, channel, sports, is_prime, is_live, medal_ceremony)
UNION ALL
SELECT 0 AS level, client_id, market_name, channel, NULL::VARCHAR AS sports, NULL::VARCHAR AS disciplines, NULL::VARCHAR AS events, is_prime, is_live, medal_ceremony, hours_sum::DECIMAL(18,2) AS hours_sum, audience_avg::DECIMAL(18,2) AS audience_avg, audience_max::DECIMAL(18,4) AS audience_max, viewer_hours_sum::DECIMAL(18,2) AS viewer_hours_sum, hours_with_audience_sum::DECIMAL(18,2) AS hours_with_audience_sum, share_avg::DECIMAL(18,2) AS share_avg FROM (SELECT client_id, market_name, channel, is_prime, is_live, medal_ceremony, ((200 * count(*) + 60) // 120)::DECIMAL(18,0) * 0.01 AS hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 100 * count(average_audience)) // (200 * count(average_audience)))::DECIMAL(18,0) * 0.01 END AS audience_avg,
       max(average_audience) AS audience_max,
       CASE WHEN count(average_audience) > 0 THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01 END AS viewer_hours_sum,
       CASE WHEN count(average_audience) > 0 THEN ((200 * count(average_audience) + 60) // 120)::DECIMAL(18,0) * 0.01 END AS hours_with_audience_sum,
       CASE WHEN count(share) > 0 THEN ((2 * sum((share * 10000)::HUGEINT) + 100 * count(share)) // (200 * count(share)))::DECIMAL(18,0) * 0.01 END AS share_avg FROM report_rows GROUP BY client_id, market_name, channel, is_prime, is_live, medal_ceremony)
