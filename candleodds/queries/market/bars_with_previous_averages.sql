-- The primary venue's bars, each with the averages of the bar before.
SELECT series, open, return_pct, direction,
    lag(COLUMNS('^[se]ma[0-9]+$')) OVER (PARTITION BY series ORDER BY open_time) AS "\0"
FROM ${moving_averages} JOIN (SELECT DISTINCT series, venue, open_time, open FROM bar_history) USING (series, venue,
    open_time)
WHERE venue = 'binance'
