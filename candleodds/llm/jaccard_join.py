"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Count shingles over the corpus and sort each document's set rarest first. Two similar sets must share
   a shingle in their prefixes, so prune any set whose prefix shingles occur nowhere else.
2. Deduplicate identical sets and partition them into *cells* of bounded size, using a min-hash of the
   prefix so that similar sets are usually co-located.
3. In each task, index one cell in a :class:`SetTrie` and probe it with the cell's own sets and a bounded
   batch of the cells that share a prefix shingle with it. Emit a link count per set and a spanning
   forest, never the matching pairs.
4. Merge the forests into connected components.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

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
from candleodds.llm.arrays import bounded_slices, unique_counts
from candleodds.llm.components import connected_components
from candleodds.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    to_fraction,
    checkpoint,
    join_results,
    unwrap_rows,
)
from candleodds.llm.gram_tables import (
    CHUNK_BYTES,
    LookupResults,
    Chunk,
    TokenisedCorpus,
)
from candleodds.llm.set_trie import SetTrie
from candleodds.llm.words import shingle_hashes
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized

# Target number of shingles per cell. Each set adds a fixed overhead, which also bounds the sets per cell.
CELL_SHINGLES = 400_000
_SET_OVERHEAD = 100

# A shingle's token has this many low bits of hash and its frequency bucket above them, so tokens sort rarest first.
_HASH_BITS = 58

# Approximate shingles per batch when converting ordered sets to Arrow, since the conversion makes several copies.
_BATCH_SHINGLES = 1 << 16


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    cell_shingles: int = CELL_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum ``doc_id`` in the connected component) and ``n_links``.

    A null or blank text has no shingles and no links. Texts are never truncated. Duplicate rows or ids
    are treated as separate documents. Rows with a null id are linked as usual, but ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input gives
    empty output.
    """
    components_df = _assign_components(
        docs, shingle_words, to_fraction(threshold), cell_shingles, chunk_bytes
    )
    return components_df.select("doc.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    cell_shingles: int = CELL_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each component of :func:`jaccard_components`.

    All columns are preserved. If linked rows tie on that id or are exact duplicates, only one is kept.
    Rows without words have no links, so they are all kept.
    """
    linked_df = _assign_components(
        docs, shingle_words, to_fraction(threshold), cell_shingles, chunk_bytes
    ).filter("n_links > 0")
    canonical_df = aggregate(
        linked_df, ["component"], doc="min_by(doc, struct(doc.doc_id IS NULL, doc))"
    )
    flags_df = project(linked_df, "doc", copies="1", stays="false").union(
        project(canonical_df, "doc", copies="0", stays="true")
    )
    duplicates_df = aggregate(
        flags_df, ["doc"], copies="sum(copies)", stays="bool_or(stays)"
    )
    duplicates_df = checkpoint(duplicates_df.filter("NOT stays OR copies > 1"))
    joined_df = join_results(docs, duplicates_df, doc=DOCUMENT_KEY)
    deduplicated_df = joined_df.filter("stays IS NULL")
    if not duplicates_df.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter("stays").dropDuplicates(["doc"])
        )
    return unwrap_rows(deduplicated_df)


def drop_residual_duplicates(
    docs: DataFrame,
    original_docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Deduplicate rows that were near-duplicates in ``original_docs``, keeping the one with the minimum id.

    Line or passage deduplication reduces a near-duplicate to the fragments in which it differed, which no longer
    match any document. Rows are matched to their originals by id, and kept if it is null, duplicated or unmatched.
    """
    all_ids_df = project(docs, "doc_id", is_original="false").union(
        project(original_docs, "doc_id", is_original="true")
    )
    matched_ids_df = aggregate(
        all_ids_df, ["doc_id"], traceable="count(*) = 2 AND count_if(is_original) = 1"
    )
    matched_ids_df = checkpoint(matched_ids_df.filter("traceable").select("doc_id"))
    texts_df = join_by_key(
        original_docs.select("doc_id", "text"),
        matched_ids_df,
        ["doc_id"],
        "text",
        "left_semi",
    )
    duplicates_df = jaccard_components(texts_df, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    residual_df = checkpoint(project(duplicates_df, traced="doc_id", is_remnant="true"))
    return unwrap_rows(
        join_results(docs, residual_df, traced="doc_id").filter("is_remnant IS NULL")
    )


def _assign_components(
    docs: DataFrame, size: int, ratio: Fraction, cell_shingles: int, chunk_bytes: int
) -> DataFrame:
    """Return each document's link count and component. Unlike ``component_id``, ``component`` is never ambiguous."""
    doc_sets_df = _build_ordered_sets(docs, size, ratio, chunk_bytes)
    first_aggs = {
        name: f"first({name})" for name in ("n_shingles", "home", "prefix", "tokens")
    }
    sets_df = aggregate(
        doc_sets_df.filter("digest IS NOT NULL"),
        ["digest"],
        copies="count(*)",
        doc_id="min(doc.doc_id)",
        **first_aggs,
    )
    sets_df = checkpoint(
        add_columns(
            sets_df,
            node="monotonically_increasing_id()",
            n_tokens="octet_length(tokens) DIV 8",
        )
    )
    edges_df = _join_cells(sets_df, ratio, cell_shingles)
    components_df = _build_components(sets_df, edges_df)
    release_materialized(sets_df, edges_df)

    digests_df = doc_sets_df.select("doc", "n_shingles", "digest")
    candidates_df = join_by_key(
        digests_df.filter("digest IS NOT NULL"), components_df, ["digest"], "doc"
    )
    return add_columns(
        union_by_name(candidates_df, digests_df.filter("digest IS NULL")),
        component_id="coalesce(component_id, doc.doc_id)",
        n_links="coalesce(n_links, 0)",
    )


def _build_ordered_sets(
    docs: DataFrame, size: int, ratio: Fraction, chunk_bytes: int
) -> DataFrame:
    """Checkpoint each document's shingle set size and, if it is a join candidate, its ordered set."""

    def extract_shingles(chunk: Chunk) -> dict[int, np.ndarray]:
        return {size: shingle_hashes(chunk.words, chunk.offsets, size)[0]}

    corpus = TokenisedCorpus(docs, chunk_bytes)
    repeated_shingles = corpus.count(extract_shingles, at_least=2)
    counts_df = corpus.look_up(extract_shingles, repeated_shingles, "count")
    schema = f"doc {DOCUMENT_KEY_TYPE}, n_shingles bigint, digest binary, home bigint, prefix array<bigint>, tokens binary"
    doc_sets_df = checkpoint(
        corpus.apply(counts_df, partial(_order_chunk, size, ratio), schema), packed=True
    )
    release_materialized(corpus.rows, repeated_shingles.rows, counts_df)
    return doc_sets_df


def _order_chunk(
    size: int, ratio: Fraction, chunk: Chunk, answers: LookupResults
) -> pa.Table:
    """Sort each document's shingles rarest first. Shingles that occur once contribute only to the set size."""
    hashes, offsets = shingle_hashes(chunk.words, chunk.offsets, size)
    # The frequency bucket is the bit length of the count, capped at 31.
    tokens = (1 << np.arange(31)).searchsorted(
        answers.values("count", size, hashes), "right"
    )
    tokens <<= _HASH_BITS
    hashes >>= 64 - _HASH_BITS
    tokens |= hashes.view(np.int64)
    del hashes
    batches = bounded_slices(np.diff(offsets), _BATCH_SHINGLES)
    sets = pa.concat_tables(
        _order_texts(ratio, tokens, offsets[batch.start : batch.stop + 1])
        for batch in batches
    )
    return sets.add_column(0, "doc", chunk.docs)


def _order_texts(ratio: Fraction, tokens: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Return one row per segment of ``tokens``, with its set size and, for join candidates, the ordered set."""
    rows = []
    for start, stop in pairwise(offsets.tolist()):
        sorted_tokens = unique_counts(tokens[start:stop])[0]
        n_singletons = sorted_tokens.searchsorted(1 << _HASH_BITS)
        prefix = sorted_tokens[
            n_singletons : len(sorted_tokens)
            - math.ceil(ratio * len(sorted_tokens))
            + 1
        ]
        row = {"n_shingles": len(sorted_tokens)}
        if len(prefix):
            row["digest"] = xxhash.xxh3_128_digest(sorted_tokens)
            row["home"] = int((prefix & ((1 << _HASH_BITS) - 1)).min())
            row["prefix"], row["tokens"] = (
                prefix.copy(),
                sorted_tokens[n_singletons:].tobytes(),
            )
        rows.append(row)
    schema = {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "home": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(schema))


def _join_cells(sets_df: DataFrame, ratio: Fraction, cell_shingles: int) -> DataFrame:
    """Run the trie joins and checkpoint each task's results: ``node``, a reachable ``root`` and ``n_links``."""
    minhash_stats_df = checkpoint(
        aggregate(
            sets_df,
            ["home"],
            home_weight=f"sum(n_tokens + {_SET_OVERHEAD})",
            home_sets="count(*)",
        )
    )
    n_cells_expr = f"ceil(home_weight / {cell_shingles})"
    cell_sets_df = add_columns(
        join_by_key(sets_df, minhash_stats_df, ["home"], "node"),
        cell=f"xxhash64(home, pmod(xxhash64(digest), {n_cells_expr}))",
        cell_weight=f"home_weight DIV least({n_cells_expr}, home_sets)",
    )
    assignments_df = checkpoint(
        _assign_cells_to_tasks(cell_sets_df, ratio, cell_shingles)
    )
    task_inputs_df = join_by_key(
        cell_sets_df.select("cell", "node", "copies", "n_shingles", "tokens"),
        assignments_df,
        ["cell"],
        "node",
    )
    schema = "node bigint, root bigint, n_links bigint"
    edges_df = checkpoint(
        task_inputs_df.groupBy("host", "turn").applyInArrow(
            lambda rows: _join_in_trie(rows, ratio), schema
        )
    )
    release_materialized(minhash_stats_df, assignments_df)
    return edges_df


def _assign_cells_to_tasks(
    cell_sets_df: DataFrame, ratio: Fraction, cell_shingles: int
) -> DataFrame:
    """Assign each ``cell`` to its join tasks, identified by (``host``, ``turn``).

    Two cells must be compared if they share a prefix shingle early enough for their set sizes (positional
    filtering): at each position, ``reach`` is the largest set size that the remaining shingles could match.
    The cell with the greater weight is the build side (``host``) and the other is the probe side (``guest``).
    Probe cells are split into batches (``turn``) of bounded weight.
    """
    numerator = ratio.numerator
    denominator = ratio.denominator
    postings_df = aggregate(
        cell_sets_df.selectExpr("*", "posexplode(prefix) AS (position, token)"),
        ["token", "cell", "cell_weight"],
        size="min(n_shingles)",
        reach=f"max((n_tokens - position) * {numerator + denominator} DIV {numerator} - n_shingles)",
    )
    cell_pairs_df = postings_df.alias("host").join(postings_df.alias("guest"), "token")
    cell_pairs_df = cell_pairs_df.filter(
        "(guest.cell_weight, guest.cell) < (host.cell_weight, host.cell)"
        " AND guest.size <= host.reach AND host.size <= guest.reach"
    )
    probes_df = project(
        cell_pairs_df, cell="guest.cell", weight="guest.cell_weight", host="host.cell"
    ).distinct()
    preceding_weight_expr = (
        "sum(weight) OVER (PARTITION BY host ORDER BY cell) - weight"
    )
    probes_df = project(
        probes_df, "host", "cell", turn=f"({preceding_weight_expr}) DIV {cell_shingles}"
    )
    cross_cell_tasks_df = project(
        probes_df, "host", "turn", cell="explode(array(host, cell))"
    )
    self_join_tasks_df = project(
        cell_sets_df.filter("home_sets > 1"), host="cell", turn="0L", cell="cell"
    )
    return cross_cell_tasks_df.union(self_join_tasks_df).distinct()


def _join_in_trie(rows: pa.Table, ratio: Fraction) -> pa.Table:
    """Join a build-side cell with one batch of probe cells. The first batch also self-joins the cell."""
    nodes, doc_counts, sizes = (
        rows[name].to_numpy() for name in ("node", "copies", "n_shingles")
    )
    sets = [np.frombuffer(tokens, np.int64) for tokens in rows["tokens"].to_pylist()]
    is_other_cell = rows["cell"].to_numpy() != rows["host"].to_numpy()
    build_indices = np.flatnonzero(~is_other_cell)
    probe_indices = np.flatnonzero(is_other_cell | (rows["turn"].to_numpy() == 0))

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    trie = SetTrie([sets[i] for i in build_indices], sizes[build_indices])
    for trie_index, matched_probes in trie.matches(
        [sets[i] for i in probe_indices], sizes[probe_indices], ratio
    ):
        build_index = build_indices[trie_index]
        neighbours = probe_indices[matched_probes]
        neighbours = neighbours[neighbours != build_index]
        link_counts[neighbours] += doc_counts[build_index]
        link_counts[build_index] += doc_counts[
            neighbours[is_other_cell[neighbours]]
        ].sum()
        if (roots[neighbours] != roots[build_index]).any():
            roots_to_merge = np.append(roots[neighbours], roots[build_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": link_counts[has_links],
        }
    )


def _build_components(sets_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Checkpoint each distinct set's ``component``, ``component_id`` and per-document link count."""
    roots_df = connected_components(edges_df)
    combined_df = union_by_name(
        project(sets_df, "node", "digest", "doc_id", root="node", n_links="copies - 1"),
        edges_df,
        roots_df,
    )
    members_df = aggregate(
        combined_df,
        ["node"],
        digest="max(digest)",
        doc_id="min(doc_id)",
        component="min(root)",
        n_links="sum(n_links)",
    )
    members_df = checkpoint(members_df)
    component_ids_df = checkpoint(
        aggregate(members_df, ["component"], component_id="min(doc_id)")
    )
    labelled_df = join_by_key(members_df, component_ids_df, ["component"], "node")
    components_df = checkpoint(
        labelled_df.select("digest", "component", "component_id", "n_links")
    )
    release_materialized(roots_df, members_df, component_ids_df)
    return components_df
