"""Backtest the built-in models on recorded ticks without look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candleodds.functions import clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    add_column_without_inlining,
    aggregate,
    all_not_null,
    select_existing_columns,
    literal,
    project,
)
from candleodds.models.scoring import ActiveModels
from candleodds.models.walk_forward import fit_daily_models
from candleodds.operators import lookup, trading
from candleodds.operators.features import serving_features, training_features
from candleodds.operators.ordered import with_scans, group_sum, running_count
from candleodds.operators.signals import market_outcomes
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import label_markets
from candleodds.reports import trades as trade_reports
from candleodds.session import run_concurrently
from candleodds.settings import CANDLE_SECONDS, TRAIN_FRACTION
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import TICK_ORDER
from candleodds.sources.scratch import (
    keeping_result,
    materialize_for_reuse,
    materialize,
)
from candleodds.strategies import (
    BASELINE_FEATURES,
    STANDARD_RULES,
    STANDARD_STOP_LOSS,
    EntryRules,
    trading_rules_from_configs,
)


@keeping_result
def backtest_configured(data: Dataset, out: Outputs) -> DataFrame:
    """Backtest each configured strategy with its point-in-time model versions, then apply stop-losses and settle."""
    archive = data.read("tick_archive")
    strategies = trading_rules_from_configs(
        data.read("strategy_configs"), data.candle_seconds
    )
    features = serving_features(archive, ["btc_binance"], data.candle_seconds)
    eligible_ticks = ActiveModels(strategies, data.read("model_versions")).entries(
        features
    )
    entries = materialize(trading.open_trades(eligible_ticks, ["stop_loss_delta"]))
    trades = trading.with_outcomes(
        entries, market_outcomes(data.read("resolution_files"))
    )
    ledger = materialize(trading.settle(trading.apply_stops(trades, archive)))
    results = trade_reports.overall_summary(ledger.filter("pnl IS NOT NULL"))
    run_concurrently(
        data.spark,
        [
            lambda: out.book_trades(ledger),
            lambda: out.report("summary").replace(results),
        ],
    )
    return ledger


@keeping_result
def backtest_lookup_holdout(
    data: Dataset,
    out: Outputs,
    rules: EntryRules = STANDARD_RULES,
    grid: lookup.Grid = lookup.DEFAULT_GRID,
    share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Fit the empirical lookup table on the earliest ``share`` of markets and backtest it on the rest."""
    archive = data.read("tick_archive")
    ranked = with_scans(
        _get_market_outcomes(data),
        [],
        ["first_tick", "market_id"],
        place=running_count(),
        markets=group_sum("1"),
    )
    markets = materialize(
        add_columns(ranked, learned=f"place <= floor({literal(share)} * markets)")
    )
    train_ticks = join_by_key(
        archive, markets.filter("learned"), ["market_id"], "seq", "left_semi"
    )
    lookup_table = lookup.build_table(
        lookup.build_observations(train_ticks, data.candle_seconds), grid
    )
    holdout_ticks = _get_candidate_ticks(data, markets.filter("NOT learned"), rules)
    ledger = materialize(
        trading.settle(
            _open_lookup_trades(
                lookup.look_up(holdout_ticks, lookup_table, grid), rules
            )
        )
    )
    results = trade_reports.summary(ledger)
    run_concurrently(
        data.spark,
        [
            lambda: out.ledger().replace(ledger),
            lambda: out.report("summary").replace(results),
        ],
    )
    return ledger


@keeping_result
def backtest_lookup_walk_forward(
    data: Dataset,
    out: Outputs,
    rules: EntryRules = STANDARD_RULES,
    grid: lookup.Grid = lookup.DEFAULT_GRID,
    stop_loss_delta: float = STANDARD_STOP_LOSS,
) -> DataFrame:
    """Backtest each candle using a lookup table fitted on all earlier candles, with and without a stop-loss.

    Publishes both ledgers. Returns the one without a stop-loss, plus ``stop_price`` and ``pnl_with_stop``.
    """
    archive = data.read("tick_archive")
    candidates = _get_candidate_ticks(data, _get_market_outcomes(data), rules)
    observations = lookup.build_observations(archive, data.candle_seconds)
    entries = materialize(
        _open_lookup_trades(
            lookup.look_up_as_of(candidates, observations, grid, data.candle_seconds),
            rules,
        )
    )
    trades_with_stop = materialize(
        trading.apply_stops(
            add_columns(entries, stop_loss_delta=literal(stop_loss_delta)), archive
        )
    )
    ledger_with_stop = trading.settle(trades_with_stop)
    # Clear the exits and settle the same trades again to get the ledger without a stop-loss.
    ledger = trading.settle(
        add_columns(
            ledger_with_stop,
            stop_price="exit_price",
            pnl_with_stop="pnl",
            **trading.NO_EXIT,
        )
    )
    run_concurrently(
        data.spark,
        [
            lambda: out.ledger().replace(ledger),
            lambda: out.ledger("ledger_with_stop").replace(ledger_with_stop),
        ],
    )
    return ledger


@keeping_result
def backtest_logistic_walk_forward(
    archive: DataFrame,
    features: Sequence[str] = BASELINE_FEATURES,
    rules: EntryRules = STANDARD_RULES,
    min_rows: int = 1_500,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Return daily prediction and trading metrics for a logistic model fitted on all earlier days."""
    labelled = training_features(archive, ["first_tick"], candle_seconds)
    dated = add_columns(labelled, trade_date=clock.utc_date("first_tick"))
    required_columns = {
        *TICK_ORDER,
        "trade_date",
        "resolved_yes",
        "yes_price",
        "time_remaining",
        "pct_change_binance",
        *features,
    }
    model_input = materialize(
        select_existing_columns(dated.filter(all_not_null(features)), required_columns)
    )
    scored = add_column_without_inlining(
        fit_daily_models(model_input, features, min_rows).score(model_input),
        "edge",
        pricing.EDGE,
    )
    return aggregate(
        scored,
        ["trade_date", "training_rows"],
        scored_rows="count(*)",
        mean_prob="avg(predicted_prob)",
        brier_score="avg(pow(predicted_prob - resolved_yes, 2))",
        trades=f"count_if({rules.condition()})",
        total_pnl=f"sum(IF({rules.condition()}, {pricing.settled_pnl('resolved_yes = 1', 'yes_price')}, 0))",
    )


def _get_market_outcomes(data: Dataset) -> DataFrame:
    """Return each market's first tick time, and its label as an outcome available at the end of its candle."""
    time_remaining = clock.time_remaining_live("first_tick", data.candle_seconds)
    candle_end = f"timestamp_seconds(unix_seconds(first_tick) + {time_remaining})"
    outcome_exprs = {"outcome": "resolved_yes <=> 1", "outcome_at": candle_end}
    return materialize_for_reuse(
        project(
            label_markets(data.read("tick_archive")),
            "market_id",
            "first_tick",
            **outcome_exprs,
        )
    )


def _get_candidate_ticks(
    data: Dataset, markets: DataFrame, rules: EntryRules
) -> DataFrame:
    """Return the ticks of ``markets`` that satisfy the entry rules, ignoring the edge conditions."""
    features = serving_features(
        data.read("tick_archive"), ["btc_binance"], data.candle_seconds
    )
    return join_by_key(
        features.filter(rules.condition(scored=False)), markets, ["market_id"], "seq"
    )


def _open_lookup_trades(predictions: DataFrame, rules: EntryRules) -> DataFrame:
    scored = add_columns(
        predictions,
        edge=pricing.EDGE,
        cell_n="n",
        strategy_id="'empirical'",
        model_id="'lookup'",
    )
    return trading.open_trades(
        scored.filter(rules.condition()), ["cell_n", "outcome", "outcome_at"]
    )
