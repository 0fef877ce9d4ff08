WITH ticks AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY datetime, seq) AS place FROM ${archived_ticks}
), markets AS (
    SELECT market_id, count(*) AS ticks,
        arg_min(resolved_yes_gamma, place) AS official,
        arg_min(resolved_yes_binance, place) AS bar,
        CASE WHEN min(place) FILTER (btc_usd IS NOT NULL) < count(*)
            THEN arg_max(btc_usd, place) > arg_min(btc_usd, place) END AS spot,
        arg_max(yes_price, place) >= 0.5 AS quoted,
        coalesce(arg_min(open_btc_binance, place), arg_min(btc_binance, place)) AS open_btc_binance,
        arg_min(open_btc_coinbase, place) AS open_btc_coinbase,
        arg_min(open_btc_kraken, place) AS open_btc_kraken
    FROM ticks
    GROUP BY market_id
)
SELECT market_id, ticks, coalesce(official, bar, spot, quoted)::INT AS resolved_yes,
    CASE WHEN official IS NOT NULL THEN 'official' WHEN bar IS NOT NULL THEN 'bar' WHEN spot IS NOT NULL THEN 'spot'
        WHEN quoted IS NOT NULL THEN 'quote' ELSE 'none' END AS label_source,
    official <> bar AS verdicts_disagree, open_btc_binance, open_btc_coinbase, open_btc_kraken
FROM markets
