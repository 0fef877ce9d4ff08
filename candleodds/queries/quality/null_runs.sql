WITH ticks AS (
    SELECT market_id, yes_price, row_number() OVER (PARTITION BY market_id ORDER BY datetime, seq)
        - row_number() OVER (PARTITION BY market_id, yes_price IS NULL ORDER BY datetime, seq) AS island
    FROM ${archived_ticks}
), outages AS (
    SELECT market_id, count(*) AS run_length FROM ticks WHERE yes_price IS NULL GROUP BY market_id, island
)
SELECT run_length, count(*) AS runs, count(DISTINCT market_id) AS markets,
    (SELECT quantile_cont(run_length, 0.5) FROM outages) AS median_length,
    (SELECT max(run_length) FROM outages) AS max_length
FROM outages
GROUP BY run_length
