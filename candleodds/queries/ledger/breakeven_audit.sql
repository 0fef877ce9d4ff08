SELECT strategy_id, count(*) AS trades, count(*) FILTER (passes) AS pass_gates, pass_gates / trades AS pass_share,
    pass_gates - count(*) FILTER (passes AND predicted_prob > yes_price / 0.98) AS fail_breakeven
FROM (SELECT *, edge >= 0.02 AND predicted_prob >= 0.7 AS passes FROM ${resolved_trades})
GROUP BY strategy_id
