-- The rows of "anchored" (x, origin, width), each with its right-closed bin. Bin 0 starts at the origin.
SELECT *, try_cast(if(x > round(origin + nearest * width, 9), nearest, nearest - 1) AS INT) AS bin,
    round(origin + bin * width, 9) AS bin_lo, round(origin + (bin::BIGINT + 1) * width, 9) AS bin_hi
FROM (SELECT *, round((x - origin) / width) AS nearest FROM anchored)
