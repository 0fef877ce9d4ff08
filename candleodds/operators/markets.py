"""Build the market catalog and resolve market outcomes from the operator's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions import clock
from candleodds.functions.expressions import aggregate, first_by, project
from candleodds.functions.payloads import field, finite_number, parse_json, text_field
from candleodds.settings import CANDLE_SECONDS, VERDICT_WAIT_SECONDS
from candleodds.sources.schemas import CANDLE_KEY, OPEN_COLUMNS
from candleodds.sources.scratch import spread

# Lowercase outcome labels for each side.
YES_LABELS = ("yes", "up")
NO_LABELS = ("no", "down")

# A market is considered settled when its YES price is at or beyond one of these thresholds.
SETTLED_YES_PRICE = 0.99
SETTLED_NO_PRICE = 0.01

_ARRIVAL_ORDER = ("received_at", "seq")
_ENCODED_LIST_PATHS = {
    "labels": ".outcomes",
    "tokens": ".clobTokenIds",
    "prices": ".outcomePrices",
}


def _filter_by_label_expr(array_column: str, labels: tuple[str, ...]) -> str:
    return f"filter({array_column}, (item, i) -> lower(get(labels, i)) IN {labels})"


def decode_responses(
    responses: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Parse each response into a ``listing`` (if it has both tokens) and a ``verdict`` (if within the settlement window)."""
    passthrough_columns = (*CANDLE_KEY, *_ARRIVAL_ORDER)
    documents = parse_json(spread(responses, *CANDLE_KEY), document="payload")
    outcome_arrays = project(
        parse_json(
            documents,
            **{
                name: text_field("document", path)
                for name, path in _ENCODED_LIST_PATHS.items()
            },
        ),
        *passthrough_columns,
        market_id=f"coalesce({field('document', '.conditionId')}, {clock.market_slug(*CANDLE_KEY)})",
        **{name: field(name, "", "array<string>") for name in _ENCODED_LIST_PATHS},
    )
    with_tokens = project(
        outcome_arrays,
        *passthrough_columns,
        "market_id",
        yes_token_id=f"try_element_at({_filter_by_label_expr('tokens', YES_LABELS)}, -1)",
        no_token_id=f"try_element_at({_filter_by_label_expr('tokens', NO_LABELS)}, -1)",
        yes_text=f"try_element_at({_filter_by_label_expr('prices', YES_LABELS)}, 1)",
    )
    close_ts = f"candle_ts + {candle_seconds}"
    in_settlement_window = f"received_at BETWEEN timestamp_seconds({close_ts}) AND timestamp_seconds({close_ts} + {VERDICT_WAIT_SECONDS})"
    yes_price = finite_number("yes_text")
    return project(
        with_tokens,
        *passthrough_columns,
        listing="IF(yes_token_id != '' AND no_token_id != '', struct(market_id, yes_token_id, no_token_id), NULL)",
        verdict=f"CASE WHEN NOT {in_settlement_window} THEN NULL "
        f"WHEN {yes_price} >= {SETTLED_YES_PRICE} THEN true WHEN {yes_price} <= {SETTLED_NO_PRICE} THEN false END",
    )


def summarize_market_responses(decoded_responses: DataFrame) -> DataFrame:
    """Return one row per requested market with its earliest listing and earliest official verdict, null where absent."""
    summaries = aggregate(
        decoded_responses,
        CANDLE_KEY,
        responses="count(*)",
        listing=first_by("listing", _ARRIVAL_ORDER),
        resolved_yes_gamma=first_by("verdict", _ARRIVAL_ORDER),
        decided_at="min(IF(verdict IS NOT NULL, received_at, NULL))",
    )
    return summaries.selectExpr(
        *CANDLE_KEY, "responses", "listing.*", "resolved_yes_gamma", "decided_at"
    )


def catalog(
    market_summaries: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Return the markets that have both a YES and a NO token."""
    return market_summaries.filter("market_id IS NOT NULL").selectExpr(
        *CANDLE_KEY,
        "market_id",
        f"{clock.market_slug(*CANDLE_KEY)} AS slug",
        "yes_token_id",
        "no_token_id",
        "timestamp_seconds(candle_ts) AS candle_start",
        f"timestamp_seconds(candle_ts + {candle_seconds}) AS candle_end",
    )


def filter_unlisted_markets(market_summaries: DataFrame) -> DataFrame:
    """Return the markets for which no response contained both tokens."""
    return market_summaries.filter("market_id IS NULL").selectExpr(
        *CANDLE_KEY, "responses"
    )


def resolve(
    market_summaries: DataFrame,
    candle_bars: DataFrame,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Return each listed market's open prices and outcome, using the bar's outcome if the official verdict times out.

    ``resolved_yes`` is null if neither is available.
    """
    return project(
        market_summaries.filter("market_id IS NOT NULL").join(
            candle_bars, list(CANDLE_KEY), "left"
        ),
        *CANDLE_KEY,
        "market_id",
        *OPEN_COLUMNS,
        "resolved_yes_gamma",
        "resolved_yes_binance",
        resolved_yes="coalesce(resolved_yes_gamma, resolved_yes_binance)",
        resolved_at=f"coalesce(decided_at, timestamp_seconds(candle_ts + {candle_seconds + VERDICT_WAIT_SECONDS}))",
    )
