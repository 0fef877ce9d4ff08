SELECT seq, market_id, datetime, resolved_yes, row_number() OVER (ORDER BY datetime, seq) - 1 AS row_index,
    CASE WHEN count(*) OVER () < 10 THEN 'both' WHEN row_index < floor(0.8 * count(*) OVER ()) THEN 'train'
        ELSE 'test' END AS split
FROM ${training_features}
WHERE pct_change_coinbase IS NOT NULL AND pct_change_kraken IS NOT NULL
