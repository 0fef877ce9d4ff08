WITH RECURSIVE bars AS (
    SELECT *, row_number() OVER in_time AS place,
        avg(close) OVER (in_time ROWS 8 PRECEDING) AS mean9, avg(close) OVER (in_time ROWS 19 PRECEDING) AS mean20
    FROM (SELECT DISTINCT * FROM bar_history)
    WINDOW in_time AS (PARTITION BY series, venue ORDER BY open_time)
), emas AS (
    SELECT series, venue, place, close AS ema9, close AS ema20, close AS ema34 FROM bars WHERE place = 1
    UNION ALL
    SELECT b.series, b.venue, b.place,
        2 / 10 * close + (1 - 2 / 10) * ema9,
        2 / 21 * close + (1 - 2 / 21) * ema20,
        2 / 35 * close + (1 - 2 / 35) * ema34
    FROM emas e JOIN bars b ON b.series = e.series AND b.venue = e.venue AND b.place = e.place + 1
)
SELECT series, venue, open_time, close, if(place >= 9, mean9, NULL) AS sma9, if(place >= 20, mean20, NULL) AS sma20,
    ema9, ema20, ema34, (close - open) / nullif(open, 0) * 100 AS return_pct,
    CASE WHEN close > open THEN 'green' WHEN close < open THEN 'red' ELSE 'doji' END AS direction
FROM bars JOIN emas USING (series, venue, place)
