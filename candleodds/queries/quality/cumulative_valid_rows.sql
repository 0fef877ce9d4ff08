SELECT seq, datetime, count(*) OVER so_far AS rows_so_far, count(*) FILTER (has_binance) OVER so_far AS valid_binance,
    count(*) FILTER (has_binance AND has_coinbase AND has_kraken) OVER so_far AS valid_all_venues
FROM ${move_availability}
WINDOW so_far AS (ORDER BY datetime, seq)
