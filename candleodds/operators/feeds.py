"""Decode raw socket messages into quotes and spot prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_column_without_inlining
from candleodds.functions.payloads import field, finite_number, parse_json
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import is_small, materialize_for_reuse, spread

OPERATOR_VENUE = "operator"
ORACLE_VENUE = "oracle"

# The operator's event types for token quotes and for its oracle coin price.
IS_QUOTE = "event_type IN ('best_bid_ask', 'last_trade_price', 'price_change')"
_ORACLE_EVENT_TYPE = "crypto_price"

_EVENT_SCHEMA = (
    "struct<event_type: string, asset_id: string, best_ask: string, price: string>"
)

# Price extraction expression for each exchange; null for message types that have no price.
_EXCHANGE_PRICE_EXPRS = {
    "binance": field("document", ".p"),
    "coinbase": f"IF({field('document', '.type')} = 'ticker', {field('document', '.price')}, NULL)",
    "kraken": f"IF({field('document', '.channel')} = 'ticker', {field('document', '.data[0].last')}, NULL)",
}


def decode_events(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per event, parsing each payload once.

    ``price`` is null unless it is a finite number. A message that is malformed or has no events yields
    one row with null event fields, as it still shows that its series was being recorded.
    """
    documents = parse_json(
        spread(messages, "seq"), document="IF(payload = 'PONG', NULL, payload)"
    )
    exchange_cases = " ".join(
        f"WHEN '{venue}' THEN {price_expr}"
        for venue, price_expr in _EXCHANGE_PRICE_EXPRS.items()
    )
    exchange_events = f"array(CAST(struct(NULL, NULL, NULL, CASE venue {exchange_cases} END) AS {_EVENT_SCHEMA}))"
    operator_events = f"coalesce({field('document', '', f'array<{_EVENT_SCHEMA}>')}, array({field('document', '', _EVENT_SCHEMA)}))"
    all_events = f"IF(venue = '{OPERATOR_VENUE}', {operator_events}, {exchange_events})"
    events = documents.selectExpr(
        "*", f"posexplode_outer({all_events}) AS (event_index, event)"
    )
    price_text = "IF(event.event_type = 'best_bid_ask', event.best_ask, event.price)"
    with_price = add_column_without_inlining(events, "price", finite_number(price_text))
    return with_price.selectExpr(
        *messages.columns, "event_index", "event.event_type", "event.asset_id", "price"
    )


def decode_quotes(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode and deduplicate the operator's quotes, then join each to its token's market and side."""
    events = decode_events(messages.filter(f"venue = '{OPERATOR_VENUE}'")).filter(
        f"{IS_QUOTE} AND price IS NOT NULL"
    )
    quotes = events.selectExpr(
        "seq", "event_index", "series", "asset_id", "received_at", "event_type", "price"
    )
    tokens = catalog.selectExpr(
        "series",
        "candle_ts",
        "market_id",
        "stack(2, 'YES', yes_token_id, 'NO', no_token_id) AS (side, asset_id)",
    )
    # Hot key detection reads the quotes a second time, so materialize them to avoid parsing twice.
    deduplicated = (
        quotes.distinct()
        if is_small(tokens)
        else materialize_for_reuse(quotes.distinct())
    )
    return join_by_key(deduplicated, tokens, ["series", "asset_id"], "seq").selectExpr(
        "seq",
        "event_index",
        "candle_ts",
        "side",
        "series",
        "market_id",
        "received_at",
        "event_type",
        "price",
    )


def decode_spot_prices(messages: DataFrame, coin: str = "BTC") -> DataFrame:
    """Decode exchange spot prices, plus the operator's price for ``coin`` under the venue ``oracle``."""
    is_exchange = f"venue != '{OPERATOR_VENUE}'"
    # Only parse operator payloads that contain the event type or a Unicode escape that could encode it.
    candidates = messages.filter(
        rf"{is_exchange} OR contains(payload, '{_ORACLE_EVENT_TYPE}') OR contains(payload, r'\u')"
    )
    is_oracle = (
        f"event_type = '{_ORACLE_EVENT_TYPE}' AND contains(upper(asset_id), '{coin}')"
    )
    prices = decode_events(candidates).filter(
        f"price IS NOT NULL AND ({is_exchange} OR {is_oracle})"
    )
    return prices.selectExpr(
        "seq",
        "event_index",
        "series",
        f"IF({is_exchange}, venue, '{ORACLE_VENUE}') AS venue",
        "received_at",
        "price",
    ).distinct()
