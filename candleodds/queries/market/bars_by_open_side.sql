-- Each bar once per average that it opened clearly above or below.
SELECT series, average, if(open > level, 'above', 'below') AS open_side, return_pct, direction
FROM (UNPIVOT ${bars_with_previous_averages} ON sma9, sma20, ema9, ema20 INTO NAME average VALUE level)
WHERE open <> 0 AND abs(open - level) > 1e-10 * open
