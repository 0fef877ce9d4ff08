"""Near-duplicate detection using MinHash LSH, with odd sketches to filter candidates.

1. Compute one bucket per band and a sketch for each distinct shingle set.
2. Compare each set with the closest of its buckets' *leaders* (the smallest node id in each bucket). This
   connects a near-duplicate cluster of any size with a couple of comparisons per member.
3. Exhaustively search only the buckets that still span several components, comparing just the sketches in
   tiles of bounded size. Members of a bucket's largest component are never compared with each other.
4. Route each set with a sketch match to the *cell* (a bounded-size partition) containing that match.

Every link is verified on the full shingle sets. Tasks emit component merges rather than matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_offsets,
    segment_sums,
    unique_counts,
)
from candleodds.llm.columns import RowGroups
from candleodds.llm.components import connected_components
from candleodds.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    TEXT,
    to_fraction,
    checkpoint,
    join_results,
    map_slices,
    on_all_cores,
    unwrap_rows,
)
from candleodds.llm.odd_sketch import (
    SKETCH_WORDS,
    LshScheme,
    hamming_distance_expr,
    pairwise_hamming_distances,
)
from candleodds.llm.words import shingle_hashes, split_words
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import keeping_result

# False negative probability for a pair exactly at the threshold. It drops sharply at higher similarities.
MISS_PROBABILITY = 1e-7

# Approximate number of shingles per cell and per batch of sets probing it. Each set adds a fixed overhead.
CELL_SHINGLES = 400_000
_SET_OVERHEAD = 100

# Approximate number of sets on each side of a tile. Sketches are compared in chunks of rows.
TILE_SETS = 1024
_TILE_ROWS = 64

_LEADERS_TRIED = 2

# Selects the document with the smallest id, nulls last.
_FIRST_DOCUMENT = "min_by(doc, struct(doc.doc_id IS NULL, doc))"


class _SearchConfig(NamedTuple):
    """Similarity criteria and partition sizes for the near-duplicate search."""

    shingle_words: int
    ratio: Fraction
    scheme: LshScheme
    cell_shingles: int
    tile_sets: int


def minhash_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **tuning: float
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in the connected component) and ``kept`` (whether the two ids are equal).
    There are no false positives. ``tuning`` accepts ``miss_chance``, ``cell_shingles`` and ``tile_sets``.

    A null or blank text has no shingles and no links. Texts are never truncated. Duplicate rows or ids
    are separate documents, and all rows whose id equals their component's id are ``kept``. Documents with
    a null id are linked normally, but ``component_id`` is null only if the component has no other id.
    Other columns are ignored. Empty input produces empty output.
    """
    assignments = _assign_components(docs, shingle_words, threshold, **tuning)
    return project(
        assignments,
        "doc.doc_id",
        "n_shingles",
        component_id="keeper.doc_id",
        kept="doc.doc_id <=> keeper.doc_id",
    )


def drop_minhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **tuning: float
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`minhash_components`.

    The row with the component's id is kept, with ties broken by text hash. Rows without words are always kept.
    """
    assignments = _assign_components(docs, shingle_words, threshold, **tuning).filter(
        "n_shingles > 0"
    )
    keep_flags = aggregate(
        assignments, ["doc"], stays="bool_or(doc = keeper)", copies="count(*)"
    )
    flagged = join_results(
        docs, checkpoint(keep_flags.filter("NOT stays OR copies > 1")), doc=DOCUMENT_KEY
    )
    return unwrap_rows(
        flagged.filter("stays IS NULL").union(
            flagged.filter("stays").dropDuplicates(["doc"])
        )
    )


@keeping_result
def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_chance: float = MISS_PROBABILITY,
    cell_shingles: int = CELL_SHINGLES,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return every ``doc`` with its ``n_shingles`` and its component's representative (``keeper``)."""
    ratio = to_fraction(threshold)
    search = _SearchConfig(
        shingle_words,
        ratio,
        LshScheme.for_threshold(threshold, miss_chance),
        cell_shingles,
        tile_sets,
    )
    corpus = project(docs, doc=DOCUMENT_KEY, text=TEXT)
    schema = f"doc {DOCUMENT_KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
    signatures = checkpoint(
        map_slices(on_all_cores(corpus), partial(_compute_signatures, search), schema)
    )
    aggs = {
        "weight": f"first(n_shingles) + {_SET_OVERHEAD}",
        "buckets": "first(buckets)",
        "sketch": "first(sketch)",
    }
    sets = aggregate(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        doc=_FIRST_DOCUMENT,
        copies="count(*)",
        **aggs,
    )
    sets = checkpoint(add_columns(sets, node="monotonically_increasing_id()"))

    members = _find_shared_buckets(sets)
    candidates = _attach_texts(sets, members, corpus)
    roots = connected_components(_link_to_leaders(members, candidates, search))
    roots = connected_components(
        roots.unionByName(_find_remaining_links(members, candidates, roots, search))
    )

    rows = signatures.select("doc", "n_shingles", "digest")
    assignments = join_by_key(
        rows, _select_representatives(sets, roots), ["digest"], "doc", "left"
    )
    return project(assignments, "doc", "n_shingles", keeper="coalesce(keeper, doc)")


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = split_words(texts)
    hashes, offsets = shingle_hashes(words.hashes(), words.offsets, shingle_words)
    return [
        unique_counts(hashes[start:stop])[0]
        for start, stop in pairwise(offsets.tolist())
    ]


def _compute_signatures(search: _SearchConfig, rows: pa.RecordBatch) -> dict:
    sets = _shingle_sets(rows["text"], search.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    buckets, sketches = search.scheme.sign(
        np.concatenate(sets), lengths_to_offsets(sizes)
    )
    row_offsets = np.arange(len(rows) + 1)
    return {
        "doc": rows["doc"],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": list_array(buckets.ravel(), row_offsets * search.scheme.bands),
        "sketch": list_array(sketches.ravel(), row_offsets * SKETCH_WORDS),
    }


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return a checkpoint of each ``node`` in each multi-node ``bucket``, with the smallest node as ``leader``."""
    schema = "bucket bigint, lane bigint, node bigint, is_shared boolean"
    postings = sets.select("node", "buckets").mapInArrow(
        lambda batches: map(_build_band_postings, batches), schema
    )
    flagged = add_columns(
        postings, is_shared="is_shared OR count(*) OVER (PARTITION BY bucket, lane) > 1"
    )
    members = checkpoint(flagged.filter("is_shared").select("bucket", "node"))
    leaders = checkpoint(aggregate(members, ["bucket"], leader="min(node)"))
    return checkpoint(join_by_key(members, leaders, ["bucket"], "node"))


def _build_band_postings(sets: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per set and band, flagging buckets that are already shared within the batch.

    ``lane`` is a salt that prevents hot keys in the shuffle. One row per bucket gets salt 0 to detect
    collisions with other batches, and the rest get unique salts.
    """
    buckets = sets["buckets"].flatten().to_numpy()
    nodes = np.repeat(
        sets["node"].to_numpy(), sets["buckets"].value_lengths().to_numpy()
    )
    groups, salts = RowGroups(buckets), nodes + 1
    salts[groups.firsts] = 0
    is_shared = groups.spread(groups.sizes > 1)
    return pa.record_batch(
        {"bucket": buckets, "lane": salts, "node": nodes, "is_shared": is_shared}
    )


def _attach_texts(sets: DataFrame, members: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return a checkpoint of the sets that share a bucket, each joined to one of its source texts."""
    shared = checkpoint(
        sets.join(members.select("node").distinct(), "node").select(
            "doc", "node", "weight", "sketch"
        )
    )
    texts = join_by_key(
        corpus, checkpoint(shared.select("doc")), ["doc"], "doc", "left_semi"
    ).dropDuplicates(["doc"])
    return checkpoint(texts.join(shared, "doc").drop("doc"))


def _link_to_leaders(
    members: DataFrame, candidates: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return verified links from each set to its closest bucket leaders by sketch distance."""
    pairs = (
        members.filter("node != leader")
        .select("node", "leader")
        .distinct()
        .join(candidates.drop("text"), "node")
    )
    pairs = join_by_key(
        checkpoint(pairs),
        project(candidates, leader="node", theirs="sketch"),
        ["leader"],
        "node",
    )
    distances = project(
        pairs,
        "node",
        "weight",
        cell="leader",
        distance=hamming_distance_expr("sketch", "theirs"),
    )
    ranked = add_columns(
        distances,
        choice="row_number() OVER (PARTITION BY node ORDER BY distance, cell)",
    )
    visits = ranked.filter(
        f"choice <= {_LEADERS_TRIED} AND distance <= {search.scheme.max_distance}"
    )
    # A leader has the smallest node id in its bucket, so negating the id gives it the higher priority.
    return _confirm(
        visits,
        add_columns(candidates, cell="node", component="node", strength="-node"),
        search,
    )


def _find_remaining_links(
    members: DataFrame, candidates: DataFrame, roots: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Find all remaining links between the components in ``roots``."""
    labelled = add_columns(
        members.join(roots, "node", "left"), component="coalesce(root, node)"
    ).drop("root")
    labelled = checkpoint(labelled)
    component_sizes = aggregate(labelled, ["bucket", "component"], size="count(*)")
    buckets = aggregate(
        component_sizes,
        ["bucket"],
        main="max(struct(size, component))",
        size="sum(size)",
    )
    unresolved = checkpoint(
        join_by_key(
            labelled, checkpoint(buckets.filter("main.size < size")), ["bucket"], "node"
        )
    )

    # Similar sets usually share a leader, so partitioning by leader co-locates them in a few cells.
    nodes = aggregate(unresolved, ["node", "component"], home="min(leader)")
    nodes = checkpoint(nodes.join(candidates.select("node", "weight"), "node"))
    priorities = checkpoint(aggregate(nodes, ["component"], strength="count(*)"))
    weights = checkpoint(aggregate(nodes, ["home"], home_weight="sum(weight)"))
    enriched = join_by_key(
        join_by_key(nodes, priorities, ["component"], "node"),
        weights,
        ["home"],
        "node",
        "inner",
        nodes,
    )
    cell = f"xxhash64(home, pmod(xxhash64(node), ceil(home_weight / {search.cell_shingles})))"
    cell_members = checkpoint(
        project(enriched, "node", "component", "strength", cell=cell).join(
            candidates, "node"
        )
    )

    tiles = _build_tiles(
        unresolved.drop("component").join(cell_members.drop("text"), "node"),
        search.tile_sets,
    )
    visits = _map_groups(
        tiles,
        partial(_filter_tile_candidates, search.scheme),
        ("node", "weight", "cell"),
    )
    return _confirm(visits.distinct(), cell_members, search)


def _build_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Split buckets into blocks and pair each block outside the largest component with every block, including itself."""
    minor_blocks, main_blocks = (
        f"ceil(({size}) / {tile_sets})" for size in ("size - main.size", "main.size")
    )
    block_expr = f"IF(component = main.component, {minor_blocks} + pmod(hash(node), {main_blocks}), pmod(hash(node), {minor_blocks}))"
    paired = add_columns(
        add_columns(members, block=block_expr),
        other=f"explode(sequence(0, {minor_blocks} + IF(block < {minor_blocks}, {main_blocks}, 0) - 1))",
    )
    return project(
        paired,
        *("node", "weight", "cell", "component", "strength", "sketch"),
        group="xxhash64(bucket, least(block, other), greatest(block, other))",
        in_rows="block <= other",
        in_columns="block >= other",
    )


def _map_groups(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    names: tuple[str, ...],
) -> DataFrame:
    """Apply ``kernel`` to each of many bounded-size groups. It must return one integer row per column in ``names``."""

    def split_by_group(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            for start, stop in pairwise(segment_offsets(group_ids).tolist()):
                yield group_ids[start], batch[start:stop]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            [chunk for _, chunk in group]
            for _, group in groupby(split_by_group(batches), itemgetter(0))
        )
        for results in batched(
            (kernel(pa.concat_batches(group)) for group in groups), 256
        ):
            yield pa.record_batch(list(np.concatenate(results, axis=1)), names)

    schema = ", ".join(f"{name} bigint" for name in names)
    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )


def _sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["sketch"].flatten().to_numpy().reshape(-1, SKETCH_WORDS)


def _flagged_indices(rows: pa.RecordBatch, flag: str) -> np.ndarray:
    return np.flatnonzero(rows[flag].to_numpy(zero_copy_only=False))


def _component_priority(rows: pa.RecordBatch) -> np.ndarray:
    """Rank rows by component ``strength``, one rank per component. The lower-priority set probes the other's cell."""
    components = rows["component"].to_numpy()
    order = np.lexsort((components, rows["strength"].to_numpy()))
    priority = np.empty_like(order)
    priority[order] = np.cumsum(np.diff(components[order], prepend=0) != 0)
    return priority


def _filter_tile_candidates(scheme: LshScheme, rows: pa.RecordBatch) -> np.ndarray:
    """Pair each set in a tile with the cells that contain a similar sketch from a higher-priority component."""
    sketches = _sketch_matrix(rows)
    priority = _component_priority(rows)
    cells, cell_idx = np.unique(rows["cell"].to_numpy(), return_inverse=True)
    row_idx = _flagged_indices(rows, "in_rows")
    col_idx = _flagged_indices(rows, "in_columns")
    probe_mask = np.zeros((len(rows), len(cells)), bool)
    for chunk in np.split(row_idx, range(_TILE_ROWS, len(row_idx), _TILE_ROWS)):
        is_close = (
            pairwise_hamming_distances(sketches[chunk], sketches[col_idx])
            <= scheme.max_distance
        )
        left, right = (
            side[hits]
            for side, hits in zip((chunk, col_idx), np.nonzero(is_close), strict=True)
        )
        for probes, targets in ((left, right), (right, left)):
            is_lower_priority = priority[probes] < priority[targets]
            probe_mask[
                probes[is_lower_priority], cell_idx[targets[is_lower_priority]]
            ] = True
    probes, probed_cells = np.nonzero(probe_mask)
    return np.stack(
        [
            rows["node"].to_numpy()[probes],
            rows["weight"].to_numpy()[probes],
            cells[probed_cells],
        ]
    )


def _confirm(
    visits: DataFrame, residents: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Verify candidate matches and return the links between components.

    Probe sets (``visits``) are compared with the sets in their target cells (``residents``) in batches of
    bounded weight.
    """
    visits = checkpoint(visits.select("node", "weight", "cell"))
    batch_counts = checkpoint(
        aggregate(visits, ["cell"], turns=f"ceil(sum(weight) / {search.cell_shingles})")
    )
    probes = add_columns(
        join_by_key(visits, batch_counts, ["cell"], "node"),
        turn="pmod(hash(node), turns)",
        hosts="false",
    )
    targets = join_by_key(
        residents.select("node", "cell"), batch_counts, ["cell"], "node"
    )
    targets = add_columns(targets, turn="explode(sequence(0, turns - 1))", hosts="true")
    assignments = project(
        union_by_name(probes, targets),
        "node",
        "hosts",
        visits="NOT hosts",
        group="xxhash64(cell, turn)",
    )
    sets = residents.select("node", "component", "strength", "sketch", "text")
    assigned_sets = join_by_key(checkpoint(assignments), sets, ["node"], "group")
    return _map_groups(assigned_sets, partial(_merge_similar, search), ("node", "root"))


def _merge_similar(search: _SearchConfig, rows: pa.RecordBatch) -> np.ndarray:
    """Merge components with a verified link in this group, mapping each non-root to the smallest connected id."""
    sets = _shingle_sets(rows["text"], search.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    shingles = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    sketches = _sketch_matrix(rows)
    priority = _component_priority(rows)
    targets = _flagged_indices(rows, "hosts")
    components = rows["component"].to_numpy()
    roots = components.copy()
    in_probe = np.zeros(len(shingles), bool)
    for probe in _flagged_indices(rows, "visits"):
        candidates = targets[
            (priority[targets] > priority[probe]) & (roots[targets] != roots[probe])
        ]
        candidates = candidates[
            pairwise_hamming_distances(sketches[[probe]], sketches[candidates])[0]
            <= search.scheme.max_distance
        ]
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = segment_sums(
            in_probe[shingles[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe[probe_shingles] = False
        union = sizes[candidates] + sizes[probe] - overlap
        if len(
            matches := candidates[
                overlap * search.ratio.denominator >= union * search.ratio.numerator
            ]
        ):
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return np.stack([components, roots])[:, components != roots]


def _select_representatives(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return a checkpoint of the representative document (``keeper``) for each duplicated or linked ``digest``."""
    linked = roots.union(project(roots, node="root", root="root").distinct())
    grouped = sets.join(linked, "node", "left").filter("root IS NOT NULL OR copies > 1")
    grouped = checkpoint(
        project(grouped, "digest", "doc", component="coalesce(root, node)")
    )
    representatives = checkpoint(
        aggregate(grouped, ["component"], keeper=_FIRST_DOCUMENT)
    )
    return checkpoint(
        join_by_key(grouped, representatives, ["component"], "digest").select(
            "digest", "keeper"
        )
    )
