WITH pages AS (
    SELECT seq, series, venue, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM bar_pages
    WHERE venue IN ('binance', 'coinbase', 'kraken')
), listed AS (
    SELECT *, json_extract(
        if(venue = 'kraken', coalesce(json_extract(body, '$.result.XXBTZUSD'), json_extract(body, '$.result.XBTZUSD')),
            body),
        '$[*]') AS bars
    FROM pages
), fields AS (
    SELECT seq, series, venue, received_at, place,
        [TRY_CAST(x AS DOUBLE) FOR x IN json_extract_string(bar, '$[*]')] AS f
    FROM (SELECT *, unnest(bars) AS bar, unnest(range(len(bars))) AS place FROM listed)
), named AS (
    SELECT *, if(venue = 'binance', f[1] / 1000, f[1]) AS epoch_seconds,
        if(venue = 'coinbase', f[4], f[2]) AS open, f[3] AS high, if(venue = 'coinbase', f[2], f[4]) AS low,
        f[5] AS close, if(venue = 'kraken', f[7], f[6]) AS volume
    FROM fields
)
SELECT series, venue, to_timestamp(epoch_seconds) AS open_time, open, high, low, close, volume, received_at
FROM named
WHERE isfinite(epoch_seconds + open + high + low + close + volume)
QUALIFY row_number() OVER (PARTITION BY series, venue, epoch_seconds ORDER BY received_at DESC, seq DESC,
    place DESC) = 1
