SELECT strategy_id, count(*) FILTER (favoured) AS candidates,
    avg((NOT resolved_yes)::INT) FILTER (favoured) AS win_rate,
    coalesce(sum(if(resolved_yes, -1, 1 / nullif(no_price, 0) * 0.98 - 1)) FILTER (favoured), 0) AS total_pnl
FROM (SELECT *, 1 - predicted_prob AS q, q - no_price >= 0.02 AND q >= 0.7 AS favoured FROM ${resolved_trades})
GROUP BY strategy_id
