-- The rows of "ranged" (x, lo, hi, bins), each with its right-closed bin.
SELECT *, len([e FOR e IN edges[2:-2] IF e < x])::INT AS bin, edges[bin + 1] AS bin_lo, edges[bin + 2] AS bin_hi
FROM (SELECT *, [lo + i * ((hi - lo) / bins) FOR i IN range(bins)] || [hi] AS edges FROM ranged WHERE x IS NOT NULL)
