WITH ranges AS (
    SELECT scenario_id, 'edge' AS dimension, 0.01::DOUBLE AS width,
        if(isfinite(min_edge), min_edge, 0) AS lo, if(isfinite(max_edge), max_edge, 0.20) AS hi
    FROM filter_scenarios
    UNION ALL
    SELECT scenario_id, 'price', 0.05,
        if(isfinite(min_price), min_price, 0.04), if(isfinite(max_price), max_price, 0.97)
    FROM filter_scenarios
), bins AS (
    SELECT scenario_id, dimension, i::INT AS bin, round(lo + i * width, 9) AS bin_lo,
        round(lo + (i + 1) * width, 9) AS bin_hi
    FROM (SELECT *, unnest(range(((hi - lo) / width)::BIGINT + 2)) AS i FROM ranges)
    WHERE bin_hi < round(hi + width / 2, 9)
)
SELECT scenario_id, strategy_id, dimension, bin, bin_lo, bin_hi, count(*) AS trades, round(sum(pnl), 9) AS total_pnl
FROM ${scenario_trades} JOIN bins USING (scenario_id)
WHERE if(dimension = 'edge', edge, yes_price) > bin_lo AND if(dimension = 'edge', edge, yes_price) <= bin_hi
GROUP BY ALL
