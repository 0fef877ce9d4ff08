"""Data quality reports on tick completeness and gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from candleodds.functions import clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    aggregate_rows,
    all_not_null,
    array_of,
    literal,
    project,
)
from candleodds.operators import ticks as tick_ops
from candleodds.operators.distributions import QUARTILES, describe_columns
from candleodds.operators.ordered import (
    with_scans,
    filled,
    group_first,
    group_last,
    group_sum,
    previous_non_null,
    running_count,
    running_sum,
)
from candleodds.settings import CANDLE_SECONDS, VENUES
from candleodds.sources.schemas import (
    CANDLE_KEY,
    MOVE_COLUMNS,
    PRICE_COLUMNS,
    SPOT_COLUMNS,
    TICK_ORDER,
)
from candleodds.sources.scratch import materialize_for_reuse

# Band edges for the percentage of a candle's ticks that are non-null: none, under half, most, nearly all, all.
COMPLETENESS_BANDS = (0, 1, 50, 99, 100, 101)

# A gap longer than this between a market's consecutive ticks counts as a collector outage.
OUTAGE_THRESHOLD_SECONDS = 5

VENUE_FEATURE_SETS = {
    "valid_binance": MOVE_COLUMNS[:1],
    "valid_all_venues": MOVE_COLUMNS,
}


def summarize_table(
    df: DataFrame, timestamp_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the file, row and market counts and time range of a tick table or ledger as read from its source."""
    return aggregate(
        add_columns(df, _file="nullif(input_file_name(), '')"),
        by,
        files="count(DISTINCT _file)",
        total_rows="count(*)",
        markets="count(DISTINCT market_id)",
        first_at=f"min({timestamp_col})",
        last_at=f"max({timestamp_col})",
        duration_seconds=clock.seconds_between(
            f"min({timestamp_col})", f"max({timestamp_col})"
        ),
    )


def describe_prices(
    ticks: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each column."""
    column_names_df = ticks.sparkSession.sql(
        f"SELECT explode({array_of(columns)}) AS column_name"
    )
    column_stats = describe_columns(
        ticks, {name: name for name in columns}, "column_name"
    )
    return column_names_df.join(column_stats, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_approx_profile(
    ticks: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Profile columns by day with fixed-size sketches: distinct markets (~1% error) and quartiles (0.1% rank error)."""

    def build_profile_exprs(name: str) -> dict[str, str]:
        quartiles_expr = (
            f"approx_percentile({name}, {array_of(QUARTILES.values())}, 1000)"
        )
        return {
            "column_name": literal(name),
            "n": f"count({name})",
            "approx_markets": f"hll_sketch_estimate(hll_sketch_agg(IF({name} IS NOT NULL, market_hash, NULL), 14))",
        } | {
            quartile: f"{quartiles_expr}[{index}]"
            for index, quartile in enumerate(QUARTILES)
        }

    dated_ticks = add_columns(
        ticks, tick_date=clock.utc_date("datetime"), market_hash="xxhash64(market_id)"
    )
    return aggregate_rows(
        dated_ticks, ["tick_date"], map(build_profile_exprs, columns)
    ).filter("n > 0")


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column. ``gap_rank`` ranks the columns that contain nulls by descending null count."""
    count_exprs = (
        {
            "column_name": literal(name),
            "total_rows": "count(*)",
            "valid_rows": f"count({name})",
        }
        for name in df.columns
    )
    return project(
        aggregate_rows(df, [], count_exprs),
        "*",
        null_rows="total_rows - valid_rows",
        pct_valid="bround(try_divide(100 * valid_rows, total_rows), 1)",
        pct_missing="bround(try_divide(100 * (total_rows - valid_rows), total_rows), 2)",
        gap_rank="IF(valid_rows < total_rows, row_number() OVER (ORDER BY valid_rows, column_name), NULL)",
    )


def null_rate_by_position(ticks: DataFrame, column: str = "yes_price") -> DataFrame:
    """Compute the null rate of ``column`` by tick position within a candle."""
    with_position = tick_ops.with_tick_position(
        tick_ops.with_candle_ts(ticks), ["market_id", "candle_ts"]
    )
    null_counts = aggregate(
        with_position,
        ["tick_position"],
        ticks="count(*)",
        null_ticks=f"count_if({column} IS NULL)",
    )
    return add_columns(null_counts, pct_null="100 * null_ticks / ticks")


def compute_null_run_lengths(ticks: DataFrame, column: str = "yes_price") -> DataFrame:
    """Compute the run-length distribution of consecutive ticks where ``column`` is null."""
    with_run_id = tick_ops.with_market_scans(
        ticks, values_before=running_count(f"{column} IS NOT NULL")
    )
    null_runs = aggregate(
        with_run_id.filter(f"{column} IS NULL"),
        ["market_id", "values_before"],
        run_length="count(*)",
    )
    runs_per_market = aggregate(null_runs, ["market_id", "run_length"], runs="count(*)")
    length_counts = materialize_for_reuse(
        aggregate(runs_per_market, ["run_length"], runs="sum(runs)", markets="count(*)")
    )
    cumulative_counts = with_scans(
        length_counts,
        [],
        ["run_length"],
        reached=running_sum("runs"),
        total=group_sum("runs"),
    )
    with_median_bounds = with_scans(
        materialize_for_reuse(cumulative_counts),
        [],
        ["run_length"],
        lower=group_first("IF(reached > (total - 1) DIV 2, run_length, NULL)"),
        upper=group_first("IF(reached > total DIV 2, run_length, NULL)"),
        max_length=group_last("run_length"),
    )
    return with_median_bounds.selectExpr(
        "run_length",
        "runs",
        "markets",
        "(lower + upper) / 2 AS median_length",
        "max_length",
    )


def rank_markets(
    ticks: DataFrame, column: str = "yes_price", top_n: int = 10
) -> DataFrame:
    """Return the top markets by tick count and by ``column`` null rate, with the count of all markets over 20% null."""
    null_counts = aggregate(
        ticks, ["market_id"], ticks="count(*)", null_ticks=f"count_if({column} IS NULL)"
    )
    market_stats = materialize_for_reuse(
        add_columns(null_counts, pct_null="100 * null_ticks / ticks")
    )
    unpivoted = market_stats.selectExpr(
        "*",
        "stack(2, 'busiest', double(ticks), 'most_null', pct_null) AS (ranking, score)",
    )
    ranked = add_columns(
        unpivoted,
        place="row_number() OVER (PARTITION BY ranking ORDER BY score DESC, market_id)",
    )
    top_markets = ranked.filter(f"place <= {top_n}").selectExpr(
        "ranking", "place", *market_stats.columns
    )
    return top_markets.withColumn(
        "markets_over_20_pct",
        aggregate(market_stats, [], n="count_if(pct_null > 20)").scalar(),
    )


def with_recorded_moves(
    archive: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Add time remaining and each venue's move from the market's first recorded price, using only tick data."""
    forward_fill_scans = {
        f"_latest_{spot_col}": filled(spot_col) for spot_col in SPOT_COLUMNS
    }
    first_value_scans = {
        f"_first_{name}": group_first(name) for name in (*SPOT_COLUMNS, "datetime")
    }
    return project(
        tick_ops.with_market_scans(
            tick_ops.coalesce_legacy_spot(archive),
            **forward_fill_scans,
            **first_value_scans,
        ),
        *archive.columns,
        time_remaining=clock.time_remaining_from_start(
            "datetime", "_first_datetime", candle_seconds
        ),
        **{
            move_col: pricing.move(f"_latest_{spot_col}", f"_first_{spot_col}")
            for move_col, spot_col in zip(MOVE_COLUMNS, SPOT_COLUMNS)
        },
    )


def compute_feature_coverage(
    recorded_moves: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Count ticks with all ``features`` non-null per strategy. Features not in the schema are reported, not checked.

    Ticks are aggregated once by a bitmask of their non-null columns, and the counts are reused for every strategy.
    """

    def build_bitmask_expr(predicate_template: str) -> str:
        return " + ".join(
            f"IF({predicate_template.format(name)}, {1 << bit}L, 0)"
            for bit, name in enumerate(recorded_moves.columns)
        )

    def build_tick_count_expr(required_mask: str) -> str:
        return f"aggregate(patterns, 0L, (total, p) -> total + IF(p.filled & {required_mask} = {required_mask}, p.ticks, 0))"

    mask_counts = aggregate(
        project(recorded_moves, filled=build_bitmask_expr("{} IS NOT NULL")),
        ["filled"],
        ticks="count(*)",
    )
    scalar_subqueries = {
        "patterns": aggregate(
            mask_counts, [], patterns="collect_list(struct(filled, ticks))"
        ).scalar(),
        "markets": aggregate(
            recorded_moves.select("market_id").distinct(), [], markets="count(*)"
        ).scalar(),
    }
    with_required_mask = add_columns(
        strategies.withColumns(scalar_subqueries),
        needed=build_bitmask_expr("array_contains(features, '{}')"),
    )
    return project(
        add_columns(
            with_required_mask,
            total_rows=build_tick_count_expr("0"),
            valid_rows=build_tick_count_expr("needed"),
        ),
        *("strategy_id", "markets", "total_rows", "valid_rows"),
        pct_valid="try_divide(100 * valid_rows, total_rows)",
        missing_columns=f"filter(features, name -> array_contains({array_of(recorded_moves.columns)}, name) IS NOT TRUE)",
    )


def availability_timeline(recorded_moves: DataFrame) -> DataFrame:
    """Return each venue's share of non-null moves per minute, including empty minutes, and its first minute with data."""
    minute_stats = aggregate(
        add_columns(recorded_moves, minute=clock.period_start_epoch("datetime", 60)),
        ["minute"],
        ticks="count(*)",
        **{
            f"share_{venue}": f"count({move_col}) / count(*)"
            for venue, move_col in zip(VENUES, MOVE_COLUMNS)
        },
    )
    first_seen_scans = {
        f"first_{venue}": group_first(
            f"IF(share_{venue} > 0, timestamp_seconds(minute), NULL)"
        )
        for venue in VENUES
    }
    with_previous_minute = with_scans(
        materialize_for_reuse(minute_stats),
        [],
        ["minute"],
        last_seen=previous_non_null("minute"),
        **first_seen_scans,
    )
    return project(
        with_previous_minute.selectExpr(
            "*",
            "explode(sequence(coalesce(last_seen + 60, minute), minute, 60)) AS shown",
        ),
        minute_start="timestamp_seconds(shown)",
        ticks="IF(shown = minute, ticks, 0)",
        **{
            f"share_{venue}": f"IF(shown = minute, share_{venue}, NULL)"
            for venue in VENUES
        },
        **{name: name for name in first_seen_scans},
    )


def compute_market_completeness(recorded_moves: DataFrame) -> DataFrame:
    """Compute the count and percentage of ticks with a non-null move for each market and venue."""
    venue_exprs = (
        {
            "venue": literal(venue),
            "ticks": "count(*)",
            "valid_ticks": f"count({move_col})",
        }
        for venue, move_col in zip(VENUES, MOVE_COLUMNS)
    )
    tick_counts = aggregate_rows(recorded_moves, ["market_id"], venue_exprs)
    return add_columns(tick_counts, pct_valid="bround(100 * valid_ticks / ticks, 1)")


def candle_completeness(
    recorded_moves: DataFrame, edges: Sequence[int] = COMPLETENESS_BANDS
) -> DataFrame:
    """Count the markets in each band of :func:`compute_market_completeness`, including empty bands."""

    def build_band_exprs(venue: str, low: int, high: int) -> dict[str, str]:
        in_band = f"venue = '{venue}' AND pct_valid >= {low} AND pct_valid < {high}"
        labels = {
            "venue": literal(venue),
            "band_lo": literal(low),
            "band_hi": literal(high),
        }
        sum_exprs = {
            name: f"coalesce(sum(IF({in_band}, {name}, 0)), 0)"
            for name in ("ticks", "valid_ticks")
        }
        return labels | {"candles": f"count_if({in_band})"} | sum_exprs

    band_exprs = (
        build_band_exprs(venue, low, high)
        for venue in VENUES
        for low, high in pairwise(edges)
    )
    return aggregate_rows(compute_market_completeness(recorded_moves), [], band_exprs)


def cumulative_valid_rows(
    recorded_moves: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = VENUE_FEATURE_SETS,
) -> DataFrame:
    """Compute running counts of all rows and of complete rows per feature set, in tick order across the archive."""
    validity_flags = project(
        recorded_moves,
        "seq",
        "datetime",
        **{name: all_not_null(columns) for name, columns in feature_sets.items()},
    )
    running_counts = {"rows_so_far": running_count()} | {
        name: running_count(name) for name in feature_sets
    }
    return with_scans(
        materialize_for_reuse(validity_flags), [], TICK_ORDER, **running_counts
    ).selectExpr("seq", "datetime", *running_counts)


def missing_opens(
    ticks: DataFrame, opens: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Count recorded candles and missing opens per series and venue, with the time of the first missing open."""
    candles = tick_ops.get_distinct_candles(ticks, candle_seconds).join(
        opens, list(CANDLE_KEY), "left"
    )
    stack_args = ", ".join(f"'{venue}', open_btc_{venue}" for venue in VENUES)
    return aggregate(
        candles.selectExpr(
            *CANDLE_KEY, f"stack({len(VENUES)}, {stack_args}) AS (venue, open)"
        ),
        ["series", "venue"],
        candles="count(*)",
        missing_candles="count_if(open IS NULL)",
        first_missing="timestamp_seconds(min(IF(open IS NULL, candle_ts, NULL)))",
    )


def compute_sampling_gaps(
    ticks: DataFrame, threshold_seconds: float = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Summarize the time gaps between consecutive ticks per market, including duplicate timestamps and outages."""
    with_previous_time = tick_ops.with_market_scans(
        ticks.select("market_id", *TICK_ORDER), before=previous_non_null("datetime")
    )
    is_outage = f"gap > {literal(threshold_seconds)}"
    return aggregate(
        add_columns(
            with_previous_time, gap=clock.seconds_between("before", "datetime")
        ),
        ["market_id"],
        ticks="count(*)",
        repeated_ticks="count_if(gap = 0)",
        outages=f"count_if({is_outage})",
        outage_seconds=f"sum(IF({is_outage}, gap, 0))",
        longest_gap="max(gap)",
        last_resumed_at=f"max(IF({is_outage}, datetime, NULL))",
    )
