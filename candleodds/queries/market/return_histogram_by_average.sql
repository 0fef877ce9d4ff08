WITH bars AS (
    SELECT *, min(return_pct) OVER both_sides AS lo, max(return_pct) OVER both_sides AS hi
    FROM ${bars_by_open_side}
    WINDOW both_sides AS (PARTITION BY series, average)
), binned AS (
    SELECT *, if(lo = hi, 0, len([e FOR e IN edges[2:-2] IF e <= return_pct]))::INT AS bin
    FROM (SELECT *, [lo + i * ((hi - lo) / 59) FOR i IN range(59)] || [hi] AS edges FROM bars)
)
SELECT series, average, open_side, bin, edges[bin + 1] AS bin_lo, edges[bin + 2] AS bin_hi,
    count(*) AS n FROM binned GROUP BY ALL
