WITH primary_bars AS (SELECT DISTINCT * FROM bar_history WHERE venue = 'binance'),
opens AS (SELECT series, open_time, open FROM primary_bars)
SELECT * FROM ${indicators_at_opens}
