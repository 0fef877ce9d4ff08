WITH judged AS (
    SELECT strategy_id, market_id, opened_at, trade_id, (side = 'YES') = s.resolved_yes AS won,
        CASE side WHEN 'YES' THEN yes_price WHEN 'NO' THEN no_price END AS paid
    FROM ${conform_ledger} JOIN ${resolution_signals} s USING (market_id)
    WHERE paid > 0
), used AS (
    SELECT 'trade' AS unit, * FROM judged
    UNION ALL
    SELECT 'market', * FROM judged
    QUALIFY row_number() OVER (PARTITION BY strategy_id, market_id ORDER BY opened_at, trade_id) = 1
), rates AS (
    SELECT strategy_id, unit, count(*) AS trials, count(*) FILTER (won) AS wins, wins / trials AS win_rate,
        least(avg(paid) / 0.98, 1) AS breakeven_rate
    FROM used GROUP BY strategy_id, unit
)
SELECT *, CASE WHEN breakeven_rate = 1 THEN 1 ELSE greatest(1e-12, list_sum([
    exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        + k * ln(breakeven_rate) + (trials - k) * ln(1 - breakeven_rate))
    FOR k IN range(wins, trials + 1)
])) END AS p_value
FROM rates
