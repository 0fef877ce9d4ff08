-- The tick buffer with NaN as null.
SELECT seq, series, market_id, datetime,
    if(isnan(COLUMNS('^(yes_price|no_price|btc_.*)$')), NULL, COLUMNS('^(yes_price|no_price|btc_.*)$')) AS "\0"
    FROM tick_buffer
