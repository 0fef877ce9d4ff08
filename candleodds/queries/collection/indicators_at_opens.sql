-- The indicators for each row of "opens" (series, open_time, open), from the earlier rows of "primary_bars".
WITH histories AS (
    SELECT series, open_time, b AS prev,
        list(close) OVER (in_time ROWS 199 PRECEDING) AS recent_closes,
        avg(volume) OVER (in_time ROWS 19 PRECEDING) AS usual_volume
    FROM primary_bars b
    WINDOW in_time AS (PARTITION BY series ORDER BY open_time)
), closes AS (
    SELECT o.*, prev, usual_volume,
        CASE WHEN len(recent_closes) >= 34 AND open IS NOT NULL THEN recent_closes END AS closes
    FROM opens o ASOF LEFT JOIN histories h ON h.series = o.series AND h.open_time < o.open_time
), emas AS (
    SELECT *,
        list_reduce(closes, lambda e, x: 2 / 10 * x + (1 - 2 / 10) * e) AS ema9_value,
        list_reduce(closes, lambda e, x: 2 / 21 * x + (1 - 2 / 21) * e) AS ema20_value,
        list_reduce(closes, lambda e, x: 2 / 35 * x + (1 - 2 / 35) * e) AS ema34_value
    FROM closes
)
SELECT series, open_time, open,
    open > ema9_value AS above_ema9, open > ema20_value AS above_ema20, open > ema34_value AS above_ema34,
    open > greatest(ema9_value, ema20_value, ema34_value) AS above_all_emas,
    open <= least(ema9_value, ema20_value, ema34_value) AS below_all_emas,
    ema9_value, ema20_value, ema34_value,
    (prev.close - prev.open) / nullif(prev.open, 0) AS prev_body_pct,
    (prev.high - prev.low) / nullif(prev.open, 0) AS prev_wick_ratio,
    prev.volume / nullif(usual_volume, 0) AS prev_rel_volume,
    prev.close > prev.open AS prev_green
FROM emas
