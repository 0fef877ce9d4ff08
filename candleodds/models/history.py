"""Time-ordered labelled rows, scanned for many models at once.

Retraining fits thousands of models whose training sets overlap almost entirely. The rows are therefore numbered
and materialized once, each training set is a :class:`Window` over them, and each scan is shared by all windows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candleodds.functions.expressions import aggregate, all_not_null, project
from candleodds.operators.kernels import coalesce_batches
from candleodds.operators.ordered import with_scans, running_count, running_sum
from candleodds.sources.schemas import TICK_ORDER
from candleodds.sources.scratch import is_small, materialize_for_reuse, materialize
from candleodds.strategies import ModelParams

MAX_POSITION = 2**62

PARTIAL_TOTALS_SCHEMA = "key bigint, values array<double>"
_MERGE_FUNCTIONS = {"sum": np.add, "max": np.maximum}

# Small inputs are repartitioned in runs of this many consecutive rows, so that every window uses all cores.
_RUN_ROWS = 1024

# Target rows per batch in a scan. Larger batches let a kernel pre-aggregate more.
_SCAN_ROWS = 100_000

# Approximate number of buckets per pass of the split position search, divided among its windows.
_SEARCH_BUCKETS = 1 << 14
_MIN_BUCKETS = 32

# Windows that need a shuffle are processed in groups, each with about this multiple of the history's row count.
_COPIES_PER_TURN = 32

# Partial totals from up to this many small files are merged on the driver to avoid a shuffle.
_FEW_FILES_THRESHOLD = 16


class Window(NamedTuple):
    """The rows at positions ``[start, stop)`` that have non-null ``features`` and are known at time ``as_of``.

    ``size`` is the row count, or ``None`` if it has not been computed yet.
    """

    features: tuple[str, ...]
    as_of: int = MAX_POSITION
    start: int = 0
    stop: int = MAX_POSITION
    size: int | None = None


class SplitPoint(NamedTuple):
    """A row offset in a window: the fraction ``share`` of its row count, rounded down, minus ``back`` rows."""

    window: Window
    share: float = 1.0
    back: int = 0


class FitRequest(NamedTuple):
    """A request to fit a model on a window of known size.

    Requests with the same ``lineage`` are in time order, so consecutive models are similar. ``start`` may hold
    the coefficients of an earlier model in the lineage as a warm start.
    """

    window: Window
    params: ModelParams = ModelParams()
    lineage: str = ""
    start: Sequence[float] | None = None


class WindowBatch(NamedTuple):
    """A batch of a window's rows. ``inputs`` has one row per feature; ``draws`` are per-tick hashes for sampling."""

    positions: np.ndarray
    draws: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray

    def take(self, indexer: slice | np.ndarray) -> WindowBatch:
        return WindowBatch(*(column[..., indexer] for column in self))


Windows = Mapping[int, Window]


class TrainingHistory:
    """Training features with their ``position`` in time order, materialized in the shared scratch space.

    ``known_from`` is a SQL expression for the time, in any integer unit, at which a row becomes visible to models.
    """

    def __init__(
        self, rows: DataFrame, features: Collection[str], known_from: str = "0"
    ):
        self.spark = rows.sparkSession
        columns = {name: f"nanvl(double({name}), NULL)" for name in sorted(features)}
        columns |= {
            "known_from": f"bigint({known_from})",
            "label": "double(resolved_yes)",
        }
        projected = materialize_for_reuse(project(rows, *TICK_ORDER, **columns))
        numbered = project(
            with_scans(projected, [], TICK_ORDER, position=running_count()),
            *columns,
            position="position - 1",
            draw=f"hash({', '.join(TICK_ORDER)})",
        )
        if is_small(projected, cores := self.spark.sparkContext.defaultParallelism):
            numbered = numbered.repartition(cores, expr(f"position DIV {_RUN_ROWS}"))
        self.rows = materialize(numbered)
        self.size, self._few_tasks = self.rows.count(), has_few_scan_tasks(self.rows)

    def scan(
        self, windows: Windows, kernel: Callable[[int, WindowBatch], dict], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each batch of each window and prepend the window's ``key`` to its output columns."""
        return self._covering(windows).mapInArrow(
            partial(_map_windows, windows, kernel), f"key bigint, {schema}"
        )

    def totals(
        self,
        windows: Windows,
        kernel: Callable[[int, WindowBatch], np.ndarray],
        agg_func: str = "sum",
        get_kind: Callable[[int], Hashable] = int,
    ) -> dict[int, np.ndarray]:
        """Return the element-wise ``sum`` or ``max`` of ``kernel``'s per-batch arrays for each non-empty window.

        The kernel may depend on a key only through ``get_kind(key)``: windows of the same kind reuse its result
        for the batches they have in common.
        """
        if not windows:
            return {}
        partial_agg = partial(
            _aggregate_windows,
            windows,
            kernel,
            _MERGE_FUNCTIONS[agg_func],
            {key: get_kind(key) for key in windows},
        )
        return merge_partial_totals(
            self._covering(windows).mapInArrow(partial_agg, PARTIAL_TOTALS_SCHEMA),
            agg_func,
            self._few_tasks,
        )

    def cut(
        self, splits: Iterable[SplitPoint]
    ) -> dict[SplitPoint, tuple[Window, Window]]:
        """Return the windows before and after each split point, with their sizes set.

        Each pass counts rows per position bucket and narrows each search to the bucket containing its split point.
        """
        splits = list(dict.fromkeys(splits))
        search_ranges = {
            key: split.window._replace(stop=min(split.window.stop, self.size))
            for key, split in enumerate(splits)
        }
        sizes = {}
        head_sizes = {}
        rows_to_skip = {}
        results = {}
        while search_ranges:
            buckets = max(_SEARCH_BUCKETS // len(search_ranges), _MIN_BUCKETS)
            counts = self.totals(
                search_ranges, partial(_count_by_bucket, search_ranges, buckets)
            )
            for key, search_range in list(search_ranges.items()):
                window, fraction, rows_back = splits[key]
                offsets = np.concatenate([[0], np.cumsum(counts.get(key, []))])
                if key not in sizes:
                    sizes[key] = int(offsets[-1])
                    head_sizes[key] = rows_to_skip[key] = max(
                        int(fraction * sizes[key]) - max(rows_back, 0), 0
                    )
                bucket = int(offsets.searchsorted(rows_to_skip[key], "right")) - 1
                width = _bucket_width(search_range, buckets)
                start = min(search_range.start + bucket * width, search_range.stop)
                rows_to_skip[key] -= offsets[bucket]
                if rows_to_skip[key]:
                    search_ranges[key] = search_range._replace(
                        start=start, stop=min(start + width, search_range.stop)
                    )
                else:
                    del search_ranges[key]
                    head = window._replace(stop=start, size=head_sizes[key])
                    results[splits[key]] = head, window._replace(
                        start=start, size=sizes[key] - head.size
                    )
        return results

    def quantiles(
        self,
        windows: Windows,
        get_values: Callable[[int, WindowBatch], np.ndarray],
        max_bins: Mapping[int, int],
        samples_per_bin: int,
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return approximate quantile bin edges for each row of ``get_values``, keyed by window key and row index.

        The edges define at most ``max_bins`` bins and are estimated from about ``samples_per_bin`` ticks per bin.
        The sample depends only on the window's own rows. If it has few enough distinct values, each gets its own bin.
        """

        def sample_batch(key: int, rows: WindowBatch) -> dict:
            stride = math.ceil(windows[key].size / (max_bins[key] * samples_per_bin))
            values = get_values(key, rows.take(rows.draws % stride == 0))
            sample = pa.array(list(values), pa.list_(pa.float64()))
            return {
                "axis": np.arange(len(values)),
                "parts": np.full(len(values), max_bins[key]),
                "sample": sample,
            }

        edges = defaultdict(partial(np.empty, 0))
        if windows:
            batch_samples = self.scan(
                windows, sample_batch, "axis bigint, parts bigint, sample array<double>"
            )
            sample_expr = "sort_array(flatten(collect_list(sample)))"
            samples = aggregate(
                batch_samples.filter("size(sample) > 0"),
                ["key", "axis", "parts"],
                sample=sample_expr,
            )
            quantiles_expr = "transform(sequence(0, parts - 1), part -> sample[int(part * size(sample) DIV parts)])"
            bin_starts_expr = f"array_distinct(IF(size(array_distinct(sample)) <= parts, sample, {quantiles_expr}))"
            for key, axis, values in samples.selectExpr(
                "key", "axis", bin_starts_expr
            ).collect():
                edges[key, axis] = np.array(values[1:])
        return edges

    def order_statistics(self, window: Window, num_bins: int) -> list[np.ndarray]:
        """Return each feature's exact, distinct upper edges of ``num_bins`` equal-frequency bins, except the last."""
        rows = self._covering({0: window}).filter(all_not_null(window.features))
        values = rows.selectExpr(
            f"posexplode(array({', '.join(window.features)})) AS (axis, value)"
        )
        counts = materialize_for_reuse(
            aggregate(values, ["axis", "value"], rows="count(*)")
        )
        ranked = with_scans(counts, ["axis"], ["value"], last_rank=running_sum("rows"))
        bins_before, bins_through = (
            f"({rank}) * {num_bins} DIV {window.size}"
            for rank in ("last_rank - rows", "last_rank")
        )
        edges = ranked.filter(
            f"{bins_before} < least({bins_through}, {num_bins - 1})"
        ).collect()
        return [
            np.sort([row.value for row in edges if row.axis == axis])
            for axis in range(len(window.features))
        ]

    def in_turns(self, windows: Windows) -> Iterator[dict[int, Window]]:
        """Yield groups of windows, sized so that shuffling one needs scratch space proportional to the history."""
        group, row_count = {}, 0
        for key, window in windows.items():
            if row_count + window.size > _COPIES_PER_TURN * self.size:
                yield group
                group, row_count = {}, 0
            group[key], row_count = window, row_count + window.size
        if group:
            yield group

    def _covering(self, windows: Windows) -> DataFrame:
        features, as_of_times, starts, stops, _ = zip(*windows.values(), strict=True)
        in_range = f"position >= {min(starts)} AND position < {max(stops)} AND known_from <= {max(as_of_times)}"
        return self.rows.filter(in_range).select(
            "position", "known_from", "draw", "label", *set().union(*features)
        )


def to_partial_totals(totals: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Convert one task's partial totals to a record batch with ``PARTIAL_TOTALS_SCHEMA``."""
    values = pa.array(
        [np.ravel(total).astype(float) for total in totals.values()],
        pa.list_(pa.float64()),
    )
    return pa.record_batch(
        {"key": pa.array(totals.keys(), pa.int64()), "values": values}
    )


def has_few_scan_tasks(df: DataFrame) -> bool:
    """Return whether a scan of ``df`` is known to run only a few tasks."""
    return (
        is_small(df, _FEW_FILES_THRESHOLD)
        and len(df.inputFiles()) <= _FEW_FILES_THRESHOLD
    )


def merge_partial_totals(
    partials: DataFrame, agg_func: str = "sum", merge_on_driver: bool = False
) -> dict[int, np.ndarray]:
    """Merge rows from :func:`to_partial_totals` element-wise into one flat array per key."""
    if merge_on_driver:
        keys, values = (column.to_numpy() for column in partials.toArrow().columns)
        return _merge_partials(zip(keys.tolist(), values), _MERGE_FUNCTIONS[agg_func])
    exploded = partials.selectExpr("key", "posexplode(values) AS (place, value)")
    totals = aggregate(exploded, ["key", "place"], value=f"{agg_func}(value)").toArrow()
    totals = totals.sort_by([("key", "ascending"), ("place", "ascending")])
    keys, starts = np.unique(totals["key"].to_numpy(), return_index=True)
    return dict(zip(keys.tolist(), np.split(totals["value"].to_numpy(), starts[1:])))


def _pieces(
    windows: Windows, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[list[int], WindowBatch]]:
    """Yield each distinct row selection of each batch with the keys of the windows that share it.

    Most selections are contiguous slices.
    """
    by_features = defaultdict(list)
    for key, window in windows.items():
        by_features[window.features].append(
            (key, window.as_of, window.start, window.stop)
        )
    bounds = {
        features: np.array(group, np.int64).T for features, group in by_features.items()
    }
    for batch in batches:
        batch = batch.sort_by("position")
        for features, (keys, as_of_times, starts, stops) in bounds.items():
            non_null = batch.select(
                ["position", "known_from", "draw", "label", *features]
            ).drop_null()
            positions, known_from, draws, labels, *inputs = (
                column.to_numpy() for column in non_null.columns
            )
            rows = WindowBatch(
                positions,
                draws,
                labels,
                np.reshape(inputs, (len(features), len(positions))),
            )
            distinct_times = np.unique(known_from)
            suffix_min_times = np.minimum.accumulate(known_from[::-1])[::-1]
            slice_starts = positions.searchsorted(starts)
            keys_by_slice = defaultdict(list)
            slice_stops = np.minimum(
                positions.searchsorted(stops),
                suffix_min_times.searchsorted(as_of_times, "right"),
            )
            slices = np.stack(
                [
                    keys,
                    slice_starts,
                    slice_stops,
                    distinct_times.searchsorted(as_of_times, "right") - 1,
                ],
                axis=1,
            )
            for key, start, stop, time_index in slices[
                slice_starts < slice_stops
            ].tolist():
                keys_by_slice[start, stop, time_index].append(key)
            for (start, stop, time_index), window_keys in keys_by_slice.items():
                if (
                    is_known := known_from[start:stop] <= distinct_times[time_index]
                ).any():
                    yield window_keys, rows.take(
                        slice(start, stop)
                        if is_known.all()
                        else start + np.flatnonzero(is_known)
                    )


def _map_windows(
    windows: Windows, kernel: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, rows in _pieces(windows, coalesce_batches(batches, _SCAN_ROWS)):
        for key in keys:
            result = pa.record_batch(kernel(key, rows))
            yield result.add_column(0, "key", pa.array(np.full(len(result), key)))


def _aggregate_windows(
    windows: Windows,
    kernel: Callable,
    merge: np.ufunc,
    kinds: Mapping,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_partials() -> Iterator[tuple[int, np.ndarray]]:
        for keys, rows in _pieces(windows, batches):
            results_by_kind = {
                kind: kernel(key, rows)
                for kind, key in {kinds[key]: key for key in keys}.items()
            }
            yield from ((key, results_by_kind[kinds[key]]) for key in keys)

    yield to_partial_totals(_merge_partials(iter_partials(), merge))


def _merge_partials(
    partials: Iterable[tuple[int, np.ndarray]], merge: np.ufunc
) -> dict[int, np.ndarray]:
    totals = {}
    for key, partial_total in partials:
        totals[key] = (
            merge(totals[key], partial_total) if key in totals else partial_total
        )
    return totals


def _bucket_width(window: Window, buckets: int) -> int:
    return -((window.start - window.stop) // buckets)


def _count_by_bucket(
    windows: Windows, buckets: int, key: int, rows: WindowBatch
) -> np.ndarray:
    edges = windows[key].start + _bucket_width(windows[key], buckets) * np.arange(
        buckets + 1
    )
    return np.diff(rows.positions.searchsorted(edges))
