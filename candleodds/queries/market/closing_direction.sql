WITH closing AS ${closing_moves}
SELECT direction, count(move) AS markets, 100 * count(move) / (SELECT nullif(count(*), 0) FROM closing) AS pct_markets,
    avg(move) AS mean_move
FROM (VALUES ('green', 1), ('red', -1), ('doji', 0), ('all', NULL)) d(direction, wanted)
LEFT JOIN closing ON wanted IS NULL OR sign(move) = wanted
GROUP BY direction
