-- Bins of five cents, from 0.04 to 0.99.
SELECT i::INT AS bin, (4 + 5 * i) / 100 AS bin_lo, (9 + 5 * i) / 100 AS bin_hi FROM range(19) bins(i)
