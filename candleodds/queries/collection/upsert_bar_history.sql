SELECT series, venue, open_time,
    coalesce(d.open, s.open) AS open, coalesce(d.high, s.high) AS high, coalesce(d.low, s.low) AS low,
    coalesce(d.close, s.close) AS close, coalesce(d.volume, s.volume) AS volume,
    CASE
        WHEN s.open IS NULL THEN 'inserted'
        WHEN d.open <> s.open OR d.high <> s.high OR d.low <> s.low OR d.close <> s.close OR d.volume <> s.volume
            THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (SELECT DISTINCT * FROM bar_history) s FULL JOIN ${decode_bars} d USING (series, venue, open_time)
