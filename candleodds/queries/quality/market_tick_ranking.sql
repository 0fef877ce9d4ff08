WITH markets AS (
    SELECT market_id, count(*) AS ticks, count(*) - count(yes_price) AS null_ticks, 100 * null_ticks / ticks AS pct_null
    FROM ${archived_ticks}
    GROUP BY market_id
), lists AS (
    SELECT 'busiest' AS ranking, row_number() OVER (ORDER BY ticks DESC, market_id)::INT AS place, * FROM markets
    UNION ALL
    SELECT 'most_null', row_number() OVER (ORDER BY pct_null DESC, market_id)::INT, * FROM markets
)
SELECT *, (SELECT count(*) FROM markets WHERE pct_null > 20) AS markets_over_20_pct FROM lists WHERE place <= 10
