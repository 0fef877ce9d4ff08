WITH points AS (
    SELECT strategy_id, unnest(['pnl', 'trades']) AS metric, unnest([total_pnl, trades::DOUBLE]) AS x FROM ${candle_pnl}
), extents AS (
    SELECT strategy_id, metric, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM points
    GROUP BY strategy_id, metric
), bins AS (
    SELECT strategy_id, metric, bin::INT AS bin, lo + bin * ((hi - lo) / 30) AS bin_lo,
        if(bin = 29, hi, lo + (bin + 1) * ((hi - lo) / 30)) AS bin_hi
    FROM (SELECT *, unnest(range(30)) AS bin FROM extents)
)
SELECT b.*, count(x) AS candles
FROM bins b LEFT JOIN points p ON p.strategy_id = b.strategy_id AND p.metric = b.metric AND x >= bin_lo
    AND (x < bin_hi OR bin = 29)
GROUP BY ALL
