"""Market rules and defaults shared by all jobs."""

# A market covers one epoch-aligned candle, sampled once per step.
CANDLE_SECONDS = 300
SAMPLE_STEP_SECONDS = 1

# Timeouts for a market's first quote (sampling) and its official outcome (resolution).
FIRST_QUOTE_WAIT_SECONDS = 30
VERDICT_WAIT_SECONDS = 290

# The market operator's fee, as a fraction of a winning payout, and the fixed stake per paper trade.
FEE = 0.02
STAKE = 1.0

# Exchanges with a spot feed. Indicators and bar-derived outcomes come from the primary venue.
VENUES = ("binance", "coinbase", "kraken")
PRIMARY_VENUE = "binance"

# Indicator windows, in bars.
SMA_LENGTHS = (9, 20)
EMA_SPANS = (9, 20, 34)
EMA_HISTORY_BARS = 200
VOLUME_BARS = 20

# Chronological train/test split: the earliest rows are used for training. Datasets below the minimum are not split.
TRAIN_FRACTION = 0.8
MIN_ROWS_TO_SPLIT = 10
