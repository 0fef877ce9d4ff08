WITH closing AS ${closing_moves}, extent AS (
    SELECT if(min(move) = max(move), 0.5, 0) AS pad, min(move) - pad AS lo,
        max(move) + pad AS hi FROM closing HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 40) AS bin_lo,
        if(bin = 39, hi, lo + (bin + 1) * ((hi - lo) / 40)) AS bin_hi
    FROM (SELECT *, unnest(range(40)) AS bin FROM extent)
)
SELECT bin, bin_lo, bin_hi, count(move) AS n
FROM bins LEFT JOIN closing ON move >= bin_lo AND (move < bin_hi OR bin = 39)
GROUP BY ALL
