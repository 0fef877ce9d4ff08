WITH names AS (
    SELECT unnest([
        'pct_change_binance', 'pct_change_coinbase', 'pct_change_kraken', 'time_remaining', 'yes_price', 'no_price',
        'spread',
        'above_ema9', 'above_ema20', 'above_ema34', 'above_all_emas', 'below_all_emas', 'ema9_value', 'ema20_value',
        'ema34_value', 'ema9_dist', 'ema20_dist', 'ema34_dist', 'prev_body_pct', 'prev_wick_ratio', 'prev_rel_volume',
        'prev_green'
    ]) AS feature
), gaps AS (
    SELECT seq, feature, if(abs(t.value - s.value) <= 1e-12, 0, abs(t.value - s.value)) AS gap
    FROM ${training_feature_values} t JOIN ${serving_feature_values} s USING (seq, feature)
)
SELECT feature, count(seq) AS paired_rows, count(seq) - count(gap) AS defaulted_rows,
    count(*) FILTER (gap > 0) AS differing_rows, avg(gap) AS mean_abs_diff, max(gap) AS max_abs_diff
FROM names LEFT JOIN gaps USING (feature)
GROUP BY feature
