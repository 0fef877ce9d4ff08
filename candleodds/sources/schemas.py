"""Explicit schemas, as mappings from column name to SQL type. Schemas are never inferred from input files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from candleodds.settings import EMA_SPANS, VENUES

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def _columns_of_type(sql_type: str, names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


QUOTE_COLUMNS = ("yes_price", "no_price")
SPOT_COLUMNS = tuple(f"btc_{venue}" for venue in VENUES)
PRICE_COLUMNS = (*QUOTE_COLUMNS, *SPOT_COLUMNS)
OPEN_COLUMNS = tuple(f"open_btc_{venue}" for venue in VENUES)
MOVE_COLUMNS = tuple(f"pct_change_{venue}" for venue in VENUES)
VERDICT_COLUMNS = ("resolved_yes_gamma", "resolved_yes_binance")
EMA_FLAG_COLUMNS = (
    *(f"above_ema{span}" for span in EMA_SPANS),
    "above_all_emas",
    "below_all_emas",
)
EMA_VALUE_COLUMNS = tuple(f"ema{span}_value" for span in EMA_SPANS)
EMA_DISTANCE_COLUMNS = tuple(f"ema{span}_dist" for span in EMA_SPANS)
PREVIOUS_BAR_COLUMNS = (
    "prev_body_pct",
    "prev_wick_ratio",
    "prev_rel_volume",
    "prev_green",
)
OHLCV = ("open", "high", "low", "close", "volume")
FEATURE_COLUMNS = (
    *MOVE_COLUMNS,
    "time_remaining",
    *QUOTE_COLUMNS,
    "spread",
    *EMA_FLAG_COLUMNS,
    *EMA_VALUE_COLUMNS,
    *EMA_DISTANCE_COLUMNS,
    *PREVIOUS_BAR_COLUMNS,
)

CANDLE_KEY = ("series", "candle_ts")
SLOT_KEY = ("series", "slot")
BAR_KEY = ("series", "venue", "open_time")
TICK_ORDER = ("datetime", "seq")
TRADE_ORDER = ("opened_at", "trade_id")

INDICATORS = (
    _columns_of_type("boolean", EMA_FLAG_COLUMNS)
    | _columns_of_type("double", EMA_VALUE_COLUMNS + PREVIOUS_BAR_COLUMNS)
    | {"prev_green": "boolean"}
)
CANDLE_CONSTANTS = (
    _columns_of_type("double", OPEN_COLUMNS)
    | _columns_of_type("boolean", VERDICT_COLUMNS)
    | INDICATORS
)

_RAW_PAYLOAD_FIELDS = {"received_at": "timestamp", "payload": "string"}
FEED_MESSAGES = {
    "seq": "bigint",
    "series": "string",
    "venue": "string",
} | _RAW_PAYLOAD_FIELDS
MARKET_RESPONSES = {
    "seq": "bigint",
    "series": "string",
    "candle_ts": "bigint",
} | _RAW_PAYLOAD_FIELDS
BAR_PAGES = {
    "seq": "bigint",
    "series": "string",
    "venue": "string",
    "candle_ts": "bigint",
} | _RAW_PAYLOAD_FIELDS

BARS = {
    "series": "string",
    "venue": "string",
    "open_time": "timestamp",
} | _columns_of_type("double", OHLCV)

_PRICE_FIELDS = _columns_of_type("double", PRICE_COLUMNS)
TICK_BUFFER = {
    "seq": "bigint",
    "series": "string",
    "market_id": "string",
    "datetime": "timestamp",
} | _PRICE_FIELDS
SAMPLED_TICKS = {
    "series": "string",
    "candle_ts": "bigint",
    "datetime": "timestamp",
    "market_id": "string",
} | _PRICE_FIELDS
EXPORTED_TICKS = (
    {"seq": "bigint", "candle_ts": "bigint"} | TICK_BUFFER | CANDLE_CONSTANTS
)
LATEST_TICK = {"series": "string"} | TICK_BUFFER
TICK_SNAPSHOT = LATEST_TICK | _columns_of_type("double", OPEN_COLUMNS) | INDICATORS

# Covers all tick file schema versions: btc_usd is the legacy name of btc_binance.
TICK_ARCHIVE = TICK_BUFFER | {"btc_usd": "double"} | CANDLE_CONSTANTS

RESOLUTION_FILES = {
    "seq": "bigint",
    "file_name": "string",
    "resolved_at": "timestamp",
    "body": "string",
}
SIGNALS = {"market_id": "string", "candle_ts": "bigint"} | _columns_of_type(
    "boolean", (*VERDICT_COLUMNS, "resolved_yes")
)
SIGNALS |= {"resolved_at": "timestamp"}
RESOLVED_MARKETS = {"series": "string", "candle_ts": "bigint"} | SIGNALS

TRADE_ENTRY = {
    "trade_id": "string",
    "opened_at": "timestamp",
    "market_id": "string",
    "yes_price": "double",
    "no_price": "double",
    "btc_usd": "double",
    "pct_change_binance": "double",
    "time_remaining": "int",
    "spread": "double",
    "side": "string",
    "predicted_prob": "double",
    "edge": "double",
    "model_id": "string",
    "strategy_id": "string",
    "stake": "double",
}
TRADE_EXIT = {
    "resolved_yes": "boolean",
    "resolved_at": "timestamp",
    "pnl": "double",
    "exit_reason": "string",
    "exit_price": "double",
}
LEDGER = TRADE_ENTRY | TRADE_EXIT

# Covers all ledger file schema versions: pct_change_open is the legacy name of pct_change_binance.
STORED_LEDGER = LEDGER | {"pct_change_open": "double"}

MODEL_VERSIONS = {
    "model_id": "string",
    "config_id": "string",
    "trained_at": "timestamp",
    "algorithm": "string",
    "feature_names": "array<string>",
    "training_rows": "bigint",
    "test_rows": "bigint",
    "metrics": "struct<auc_roc: double, brier_score: double, accuracy: double>",
    "feature_importance": "array<struct<feature: string, importance: double>>",
    "artifact": "struct<intercept: double, weights: array<double>, means: array<double>, scales: array<double>>",
}

# The model registry published by training jobs also stores boosted trees and each version's config.
REGISTERED_VERSIONS = MODEL_VERSIONS | {
    "forest": "binary",
    "node_rows": "array<bigint>",
    "config": "string",
}

PREDICT_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "config_id": "string",
    "market_id": "string",
    "yes_price": "double",
    "no_price": "double",
    "btc_binance": "double",
    "time_remaining": "int",
} | _columns_of_type("double", MOVE_COLUMNS)

ENTRY_BOUNDS = {
    "min_edge": "double",
    "max_edge": "double",
    "min_time": "int",
    "max_time": "int",
    "min_price": "double",
    "max_price": "double",
}

STRATEGY_CONFIGS = {
    "strategy_id": "string",
    "strategy_type": "string",
    "algorithm": "string",
    "features": "array<string>",
    "stop_loss_delta": "double",
    "min_training_rows": "bigint",
    "max_training_rows": "bigint",
    "retrain_every_n_candles": "int",
    "params": "struct<c: double, max_iter: int, n_estimators: int, learning_rate: double, "
    "max_depth: int, num_leaves: int, random_state: int>",
    "entry_rules": f"struct<{to_ddl(ENTRY_BOUNDS)}>",
}

FILTER_SCENARIOS = {"scenario_id": "bigint", "side": "string"} | ENTRY_BOUNDS
FILTER_SCENARIOS |= {
    "min_move": "double",
    "max_move": "double",
    "nonzero_move": "boolean",
}

INPUT_TABLES = {
    "feed_messages": FEED_MESSAGES,
    "market_responses": MARKET_RESPONSES,
    "bar_pages": BAR_PAGES,
    "bar_history": BARS,
    "tick_buffer": TICK_BUFFER,
    "tick_archive": TICK_ARCHIVE,
    "resolution_files": RESOLUTION_FILES,
    "trade_ledger": STORED_LEDGER,
    "model_versions": MODEL_VERSIONS,
    "predict_requests": PREDICT_REQUESTS,
    "strategy_configs": STRATEGY_CONFIGS,
    "filter_scenarios": FILTER_SCENARIOS,
}
