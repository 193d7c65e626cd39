WITH
-- @common
, lvl3 AS (
    SELECT market_name, sports, disciplines, events,
           CASE WHEN count(average_audience) > 0
                THEN ((2 * sum((average_audience * 10000)::HUGEINT) + 6000) // 12000)::DECIMAL(18,0) * 0.01 END AS vh
    FROM report_rows_all
    GROUP BY client_id, market_name, channel, sports, disciplines, events, is_prime, is_live, medal_ceremony
), totals AS (
    SELECT market_name, sports, disciplines, events, sum(vh) AS viewer_hours FROM lvl3 GROUP BY ALL
    HAVING sum(vh) IS NOT NULL
)
SELECT market_name, rank::INTEGER AS rank, sports, disciplines, events, viewer_hours::DECIMAL(18,2) AS viewer_hours
FROM (SELECT *, row_number() OVER (PARTITION BY market_name ORDER BY viewer_hours DESC, sports NULLS FIRST,
                                   disciplines NULLS FIRST, events NULLS FIRST) AS rank FROM totals)
WHERE rank <= 10
