SELECT series, * EXCLUDE (series) FROM ${buffered_ticks}
QUALIFY row_number() OVER (PARTITION BY series ORDER BY datetime DESC, seq DESC) = 1
