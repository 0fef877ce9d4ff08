WITH ticks AS (
    SELECT yes_price, no_price, round(yes_price + no_price - 1, 9) AS spread,
        (row_number() OVER (PARTITION BY market_id ORDER BY datetime, seq) - 1)::INT AS tick_position
    FROM ${archived_ticks}
    QUALIFY tick_position < 20
), quartiles AS (
    SELECT tick_position, quantile_cont(yes_price, 0.25) AS yes_q25, quantile_cont(yes_price, 0.75) AS yes_q75,
        1.5 * (yes_q75 - yes_q25) + 1e-9 AS reach
    FROM ticks
    GROUP BY tick_position
)
SELECT tick_position, count(yes_price) AS n_valid,
    100 * n_valid / (SELECT count(DISTINCT market_id) FROM tick_archive) AS availability_pct,
    avg(yes_price) AS yes_mean, stddev_samp(yes_price) AS yes_std, yes_q25, median(yes_price) AS yes_median, yes_q75,
    least(yes_q25, min(yes_price) FILTER (yes_price >= yes_q25 - reach)) AS whisker_lo,
    greatest(yes_q75, max(yes_price) FILTER (yes_price <= yes_q75 + reach)) AS whisker_hi,
    avg(no_price) AS no_mean, avg(spread) AS spread_mean, stddev_samp(spread) AS spread_std
FROM ticks JOIN quartiles USING (tick_position)
GROUP BY tick_position, yes_q25, yes_q75
