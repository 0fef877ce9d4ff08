"""NumPy and Arrow kernels for operations that are expensive in SQL. Spark sorts and partitions their input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A node of a boosted tree. A row goes left if its feature is below the threshold. A leaf's child indices
# point to itself. Children are stored after their parent.
TREE_NODE_DTYPE = np.dtype(
    [
        ("is_root", "?"),
        ("feature", "<i2"),
        ("threshold", "<f8"),
        ("left", "<i4"),
        ("right", "<i4"),
        ("logit", "<f8"),
    ]
)

_MASK_BITS = 64


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least ``rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def find_leaf_indices(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Traverse ``tree`` and return the leaf's node index for each sample (column) of ``inputs``."""
    children = np.stack([tree["left"], tree["right"]], axis=1).astype(np.intp)
    num_samples = inputs.shape[1]
    flat_children = children.ravel()
    thresholds = tree["threshold"].copy()
    offsets = tree["feature"].astype(np.intp) * num_samples
    sample_indices = np.arange(num_samples)
    values = inputs.ravel()
    node_indices, level_nodes, child_pairs = (
        np.zeros(num_samples, np.intp),
        [0],
        children.tolist(),
    )
    while level_nodes := [
        child for node in level_nodes for child in child_pairs[node] if child != node
    ]:
        node_indices = flat_children[
            2 * node_indices
            + (
                values[offsets[node_indices] + sample_indices]
                >= thresholds[node_indices]
            )
        ]
    return node_indices


def match_leaves_by_bitmask(
    leaves: Sequence[int], tree: np.ndarray, bins: np.ndarray, bin_count: int
) -> np.ndarray:
    """Return the index into ``leaves`` for each sample (column) of ``bins``; at least ``len(leaves)`` if none matches.

    Thresholds are bin indices. Each feature bin has a bitmask of reachable leaves (Lucchese et al., 2015),
    so a sample costs one lookup per feature regardless of tree depth.
    """
    if len(leaves) > _MASK_BITS:
        leaf_positions = np.full(len(tree), len(leaves))
        leaf_positions[leaves] = np.arange(len(leaves))
        return leaf_positions[find_leaf_indices(tree, bins)]
    full_mask = (1 << len(leaves)) - 1
    subtree_masks = {int(leaf): 1 << position for position, leaf in enumerate(leaves)}
    bin_masks = np.full(
        (len(bins), bin_count), full_mask, np.min_scalar_type(full_mask)
    )
    for node, (_, feature, threshold, left, right, _) in reversed(
        list(enumerate(tree.tolist()))
    ):
        if left != right:
            subtree_masks[node] = subtree_masks.get(left, 0) | subtree_masks.get(
                right, 0
            )
            bin_masks[feature, : int(threshold)] &= full_mask ^ subtree_masks.get(
                right, 0
            )
            bin_masks[feature, int(threshold) :] &= full_mask ^ subtree_masks.get(
                left, 0
            )
    return np.bitwise_count(reduce(np.bitwise_and, map(np.take, bin_masks, bins)) - 1)


def predict_binned_logits(
    tree: np.ndarray, bins: np.ndarray, bin_count: int
) -> np.ndarray:
    """Predict a logit for each sample (column) of ``bins``, using a tree whose thresholds are bin indices."""
    leaves = np.flatnonzero(tree["left"] == tree["right"])
    return tree["logit"][leaves].take(
        match_leaves_by_bitmask(leaves, tree, bins, bin_count)
    )


def predict_forest_probabilities(forest: bytes, inputs: np.ndarray) -> np.ndarray:
    """Predict a probability for each sample (column) of ``inputs``, using a serialized ``TREE_NODE_DTYPE`` array."""
    nodes = np.frombuffer(forest, TREE_NODE_DTYPE).copy()
    bins = np.empty(inputs.shape, np.intp)
    for feature, values in enumerate(inputs):
        split_mask = (nodes["feature"] == feature) & (nodes["left"] != nodes["right"])
        bin_edges, edge_indices = np.unique(
            nodes["threshold"][split_mask], return_inverse=True
        )
        nodes["threshold"][split_mask] = edge_indices + 1
        bins[feature] = np.where(
            np.isnan(values), 0, bin_edges.searchsorted(values, "right")
        )
    roots = np.flatnonzero(nodes["is_root"])
    logits = np.zeros(inputs.shape[1])
    bin_count = bins.max(initial=0) + 1
    for root, tree in zip(roots, np.split(nodes, roots[1:])):
        tree["left"] -= root
        tree["right"] -= root
        logits += predict_binned_logits(tree, bins, bin_count)
    return sigmoid(logits)


def score_with_forest(rows: pa.Table, version: pa.Table) -> pa.Table:
    """Score ``rows`` with a model version's ``forest``, replacing ``_inputs`` with ``predicted_prob``."""
    probabilities = np.empty(0)
    if rows.num_rows:
        inputs = pc.list_flatten(rows["_inputs"]).to_numpy().reshape(rows.num_rows, -1)
        probabilities = predict_forest_probabilities(
            version["forest"][0].as_py(), inputs.T
        )
    return rows.drop_columns("_inputs").append_column(
        "predicted_prob", pa.array(probabilities)
    )


def compute_trailing_emas(
    closes: np.ndarray, spans: Sequence[int], lookback: int
) -> np.ndarray:
    """Compute the EMA of up to ``lookback`` preceding closes for each span and bar, seeded with the oldest of them.

    The recurrence is vectorized across bars and applied one step at a time, so rounding matches a scalar
    loop exactly. The first bar has no preceding close and uses its own.
    """
    alpha = 2 / (np.array(spans, dtype=float)[:, None] + 1)
    num_bars = len(closes)
    emas = np.tile(
        closes[np.maximum(np.arange(num_bars) - lookback, 0)], (len(spans), 1)
    )
    weighted_closes = alpha * closes
    for lag in range(min(lookback, num_bars) - 1, 0, -1):
        emas[:, lag + 1 :] *= 1 - alpha
        emas[:, lag + 1 :] += weighted_closes[:, 1 : num_bars - lag]
    return emas


def find_previous_at_most(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each position, return the nearest earlier index whose value is at most its limit; negative if none.

    NaN values never match. The search uses a sparse table of range minima to skip successively
    smaller ranges whose minimum exceeds the limit.
    """
    range_minima = [values]
    while (width := 2 ** (len(range_minima) - 1)) < len(values):
        previous_level = range_minima[-1]
        range_minima.append(
            np.concatenate(
                [
                    previous_level[:width],
                    np.fmin(previous_level[width:], previous_level[:-width]),
                ]
            )
        )
    indices = positions - 1
    for level in reversed(range(len(range_minima))):
        no_match = ~(range_minima[level][np.maximum(indices, 0)] <= limits)
        indices = indices - no_match * 2**level
    return indices


def find_stop_loss_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each trade, find the first subsequent tick in its market at or below its stop level.

    Rows must be grouped by ``lane`` and sorted latest first. ``level`` holds the price for ticks and the
    stop level for trades. The state carried between batches holds only ticks that could still be the
    first to trigger a stop, which is at most one per distinct price.
    """
    current_lane = None
    prices = np.empty(0)
    times = np.empty(0, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        lanes = batch["lane"]
        if lanes[0] != current_lane:
            prices, times = prices[:0], times[:0]
        batch_offset = len(prices)
        is_trade = batch["trade"].is_valid().to_numpy(zero_copy_only=False)
        levels = batch["level"].to_numpy(zero_copy_only=False)
        prices = np.concatenate([prices, np.where(is_trade, np.nan, levels)])
        times = np.concatenate([times, batch["at"].to_numpy()])
        lane_changes = np.flatnonzero(
            pc.not_equal(lanes[1:], lanes[:-1]).to_numpy(zero_copy_only=False)
        )
        lane_starts = np.concatenate([[0], lane_changes + 1 + batch_offset])

        trade_indices = np.flatnonzero(is_trade) + batch_offset
        stop_indices = find_previous_at_most(prices, trade_indices, levels[is_trade])
        not_triggered = (
            stop_indices
            < lane_starts[np.searchsorted(lane_starts, trade_indices, side="right") - 1]
        )
        stop_indices[not_triggered] = 0
        yield pa.record_batch(
            {
                "trade": batch["trade"].filter(is_trade),
                "stop_micros": pa.array(times[stop_indices], mask=not_triggered),
                "stop_price": pa.array(prices[stop_indices], mask=not_triggered),
            }
        )

        current_lane = lanes[-1]
        prices = prices[lane_starts[-1] :]
        times = times[lane_starts[-1] :]
        suffix_min = np.append(np.fmin.accumulate(prices[::-1])[::-1][1:], np.nan)
        is_candidate = ~np.isnan(prices) & ~(suffix_min <= prices)
        prices = prices[is_candidate]
        times = times[is_candidate]
