"""Backtest custom strategies with the same entry, stop-loss and settlement logic as the built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

from candleodds.functions import clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    literal,
    struct_of,
)
from candleodds.operators import lookup, trading
from candleodds.operators.features import serving_features
from candleodds.operators.skew import join_by_key
from candleodds.reports.trades import RESULT_COUNTS
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources.scratch import create_scratch_path, scratch_scope, materialize
from candleodds.strategies import STANDARD_RULES, STANDARD_STOP_LOSS, EntryRules


class Strategy(Protocol):
    """The interface that every strategy must implement."""

    strategy_id: str
    entry_rules: EntryRules
    stop_loss_delta: float | None

    def score(self, features: DataFrame) -> DataFrame:
        """Return every row of the serving features with ``predicted_prob`` added. Ticks with a null value are skipped."""

    def refit(self, history: DataFrame) -> Strategy:
        """Return the strategy refitted on the archived ticks of closed markets."""


@runtime_checkable
class IncrementalStrategy(Protocol):
    """A strategy that trains incrementally, so a backtest reads each market once instead of once per period."""

    def update(self, newly_closed: DataFrame) -> Strategy:
        """Like ``refit``, but takes only the ticks of markets that have closed since the last call."""


@runtime_checkable
class SinglePassStrategy(Protocol):
    """A strategy that can score all periods in one pass, so a backtest does not need to loop over them."""

    def score_as_of(
        self, features: DataFrame, history: DataFrame, period_seconds: int
    ) -> DataFrame:
        """Like ``score``, but scores each tick using only markets whose ``last_tick`` is in an earlier period."""


@dataclass(frozen=True)
class FormulaStrategy:
    """A strategy whose probability is a SQL expression over the serving features. It requires no training."""

    strategy_id: str
    probability: str
    entry_rules: EntryRules = EntryRules()
    stop_loss_delta: float | None = None

    def score(self, features: DataFrame) -> DataFrame:
        return add_columns(features, predicted_prob=self.probability)

    def refit(self, history: DataFrame) -> FormulaStrategy:
        return self

    def score_as_of(
        self, features: DataFrame, history: DataFrame, period_seconds: int
    ) -> DataFrame:
        return self.score(features)


@dataclass(frozen=True)
class EmpiricalStrategy:
    """A strategy backed by the empirical lookup table. It does not trade until it has been fitted."""

    strategy_id: str = "empirical"
    entry_rules: EntryRules = STANDARD_RULES
    stop_loss_delta: float | None = None
    grid: lookup.Grid = lookup.DEFAULT_GRID
    table: DataFrame | None = None
    candle_seconds: int = CANDLE_SECONDS

    def score(self, features: DataFrame) -> DataFrame:
        if self.table is None:
            return add_columns(features, predicted_prob="double(NULL)")
        return lookup.look_up(features, self.table, self.grid).selectExpr(
            *features.columns, "predicted_prob"
        )

    def refit(self, history: DataFrame) -> EmpiricalStrategy:
        return replace(self, table=None).update(history)

    def update(self, newly_closed: DataFrame) -> EmpiricalStrategy:
        new_cells = lookup.build_table(
            lookup.build_observations(newly_closed, self.candle_seconds), self.grid
        )
        return replace(
            self,
            table=materialize(
                new_cells
                if self.table is None
                else lookup.merge_tables(self.table.union(new_cells))
            ),
        )

    def score_as_of(
        self, features: DataFrame, history: DataFrame, period_seconds: int
    ) -> DataFrame:
        observations = lookup.build_observations(
            history, self.candle_seconds, keep=["last_tick"]
        )
        predictions = lookup.look_up_as_of(
            features, observations, self.grid, period_seconds, "datetime", "last_tick"
        )
        return predictions.selectExpr(*features.columns, "predicted_prob")


def build_momentum_strategy(
    strategy_id: str,
    intercept: float,
    slope: float,
    venue: str,
    stop_loss_delta: float | None = None,
) -> FormulaStrategy:
    """Build a heuristic strategy whose YES probability is linear in one venue's relative price change."""
    probability = f"least(0.99D, greatest(0.01D, {literal(intercept)} + {literal(slope)} * pct_change_{venue}))"
    return FormulaStrategy(
        strategy_id,
        probability,
        EntryRules(0.01, 0.20, 15, 285, 0.04, 0.97),
        stop_loss_delta,
    )


MOMENTUM_STRATEGIES = (
    build_momentum_strategy("a", 0.53, 200, "binance"),
    build_momentum_strategy("b", 0.50, 250, "binance"),
    build_momentum_strategy("c", 0.52, 300, "coinbase"),
    build_momentum_strategy("d", 0.55, 150, "kraken", STANDARD_STOP_LOSS),
)


def backtest(
    archive: DataFrame,
    outcomes: DataFrame,
    strategies: Sequence[Strategy],
    refit_seconds: int | None = None,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Backtest ``strategies`` on the archive and return the trade ledger.

    If ``refit_seconds`` is set, time is split into aligned periods of that length. For each period, strategies
    are fitted on the markets whose last tick precedes it. All :class:`SinglePassStrategy` instances
    are scored in one pass; the others take one iteration per period.
    """
    if not strategies or len({strategy.strategy_id for strategy in strategies}) < len(
        strategies
    ):
        raise ValueError("Give at least one strategy, and each its own id.")
    features = serving_features(archive, ["btc_binance"], candle_seconds)
    if refit_seconds is None:
        entries = _generate_entries(features, strategies)
    else:
        last_ticks = materialize(
            aggregate(archive, ["market_id"], last_tick="max(datetime)")
        )
        history = join_by_key(archive, last_ticks, ["market_id"], "seq")
        single_pass = [
            strategy
            for strategy in strategies
            if isinstance(strategy, SinglePassStrategy)
        ]
        iterative = [
            strategy
            for strategy in strategies
            if not isinstance(strategy, SinglePassStrategy)
        ]
        entry_dfs = (
            [
                _generate_walk_forward_entries(
                    features, history, iterative, refit_seconds
                )
            ]
            if iterative
            else []
        )
        if single_pass:
            entry_dfs.append(
                _generate_entries(
                    features,
                    single_pass,
                    lambda strategy, df: strategy.score_as_of(
                        df, history, refit_seconds
                    ),
                )
            )
        entries = union_by_name(*entry_dfs)
    return trading.settle(
        trading.apply_stops(trading.with_outcomes(entries, outcomes), archive)
    )


def _generate_walk_forward_entries(
    features: DataFrame,
    history: DataFrame,
    strategies: Sequence[Strategy],
    period_seconds: int,
) -> DataFrame:
    """Refit the strategies and generate entries for each period, appending them to one table.

    Both inputs are first materialized sorted by period, so each iteration reads only the range it needs.
    """
    spark = features.sparkSession
    path = create_scratch_path(spark)
    schema = _generate_entries(features, [FormulaStrategy("", "0D")]).schema

    def materialize_by_period(df: DataFrame, timestamp: str) -> DataFrame:
        return materialize(
            add_columns(
                df, _period=clock.period_start_epoch(timestamp, period_seconds)
            ).orderBy("_period")
        )

    with scratch_scope():
        ticks = materialize_by_period(features, "datetime")
        sorted_history = materialize_by_period(history, "last_tick").drop("last_tick")
        incremental_filter = "true"
        for (period_start,) in (
            ticks.select("_period").distinct().orderBy("_period").toLocalIterator()
        ):
            closed = sorted_history.filter(f"_period < {period_start}")
            newly_closed, closed = closed.filter(incremental_filter).drop(
                "_period"
            ), closed.drop("_period")
            strategies = [
                (
                    strategy.update(newly_closed)
                    if isinstance(strategy, IncrementalStrategy)
                    else strategy.refit(closed)
                )
                for strategy in strategies
            ]
            _generate_entries(
                ticks.filter(f"_period = {period_start}").drop("_period"), strategies
            ).write.mode("append").parquet(path)
            incremental_filter = f"_period >= {period_start}"
    return spark.read.schema(schema).parquet(path)


def aggregate_results_by_market(ledger: DataFrame) -> DataFrame:
    """Return counts of total, stopped, open and winning trades, and the realized P&L, per strategy and market."""
    return aggregate(
        ledger,
        ["strategy_id", "market_id"],
        trades=RESULT_COUNTS["trades"],
        stopped=RESULT_COUNTS["stopped"],
        still_open=f"count_if({trading.IS_OPEN})",
        wins=RESULT_COUNTS["wins"],
        total_pnl=pricing.round_float_noise("coalesce(sum(pnl), 0)"),
    )


def _generate_entries(
    features: DataFrame,
    strategies: Sequence[Strategy],
    score_fn: Callable[
        [Strategy, DataFrame], DataFrame
    ] = lambda strategy, df: strategy.score(df),
) -> DataFrame:
    """Score all strategies in one pass over the ticks, and open a trade wherever a strategy's entry rules are met."""
    scored, candidate_columns = features, []
    for index, strategy in enumerate(strategies):
        candidate_columns.append(f"_offer{index}")
        candidate_expr = struct_of(
            strategy_id=literal(strategy.strategy_id),
            stop_loss_delta=f"double({literal(strategy.stop_loss_delta)})",
            predicted_prob="double(predicted_prob)",
            edge="edge",
            tradeable=strategy.entry_rules.condition(),
        )
        with_edge = add_columns(score_fn(strategy, scored), edge=pricing.EDGE)
        scored = with_edge.selectExpr(
            *scored.columns, f"{candidate_expr} AS {candidate_columns[-1]}"
        )
    candidates = scored.selectExpr(
        *features.columns,
        f"inline(array({', '.join(candidate_columns)}))",
        "'custom' AS model_id",
    )
    return trading.open_trades(candidates.filter("tradeable"), ["stop_loss_delta"])
