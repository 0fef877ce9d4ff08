-- Each market's move on its complete tick nearest the close.
SELECT market_id, pct_change_binance AS move FROM ${ticks_with_moves}
WHERE complete
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY time_left, datetime DESC, seq DESC) = 1
