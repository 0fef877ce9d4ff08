-- Each closed trade once per scenario that it passes.
SELECT scenario_id, min_edge, min_price, t.*
FROM filter_scenarios s JOIN ${closed_trades} t ON (s.side IS NULL OR t.side = s.side)
    AND (min_edge IS NULL OR edge >= min_edge) AND (max_edge IS NULL OR edge <= max_edge)
    AND (min_time IS NULL OR time_remaining >= min_time) AND (max_time IS NULL OR time_remaining <= max_time)
    AND (min_price IS NULL OR yes_price >= min_price) AND (max_price IS NULL OR yes_price <= max_price)
    AND (min_move IS NULL OR pct_change_binance >= min_move) AND (max_move IS NULL OR pct_change_binance <= max_move)
    AND (nonzero_move IS NOT TRUE OR pct_change_binance IS DISTINCT FROM 0)
