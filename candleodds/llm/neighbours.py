"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists (Chen et al., 2021).

Each distinct vector is assigned to its nearest centroid's posting list and, if it is near a boundary,
replicated to others. A query searches the centroid graph and probes the lists that are nearly as close
as the nearest. Spark cogroups lists and queries into bounded-size tiles, where exact distances are computed.

Inputs must have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are dropped,
as are vectors that are null, empty or all zero, or contain a null or non-finite component. Duplicate ids
are deduplicated to their smallest vector. Only vectors of the most common dimension can be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_offsets,
)
from candleodds.llm.centroids import (
    MAX_DISTANCE_CELLS,
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    squared_distances,
)
from candleodds.llm.corpus import checkpoint
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized, scratch_scope


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    The index has one posting list per ``list_rows`` vectors, with at least sqrt(n) lists for n vectors and at
    most ``max_lists``; past that cap, lists grow longer. Centroids are fitted on ``sample_per_list`` vectors
    per list, capped at ``max_sample_bytes``. A vector is assigned to up to ``replicas`` lists whose centroids
    are within ``boundary_ratio`` times the nearest distance and lie in different directions from it. A task compares
    about ``tile_rows`` postings with as many queries; longer lists are split into tiles, all of which are searched.
    """

    list_rows: int = 128
    max_lists: int = 16_384
    sample_per_list: int = 32
    max_sample_bytes: int = 128 << 20
    replicas: int = 6
    boundary_ratio: float = 1.15
    tile_rows: int = 2_048


@dataclass(frozen=True)
class VectorIndex:
    """A posting-list index for approximate nearest neighbour search.

    ``vectors`` holds every valid row, and ``postings`` holds each distinct vector with its ``lists``.
    ``sizes`` counts the distinct vectors that are nearest to each centroid.
    """

    settings: IndexSettings
    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings | None = None
    ) -> VectorIndex:
        """Fit centroids on a bounded sample and index every vector. Searching an empty index returns no rows."""
        settings = settings or IndexSettings()
        valid = checkpoint(_usable(embeddings))
        length_counts = aggregate(
            project(valid, length="size(vector)"), ["length"], rows="count(*)"
        )
        most_common = length_counts.orderBy(desc("rows"), "length").first()
        dimensions = most_common.length if most_common else 1
        vectors = valid.filter(f"size(vector) = {dimensions}")
        distinct = checkpoint(
            aggregate(vectors, ["vector"], vec_id="min(vec_id)").select(
                "vec_id", "vector"
            )
        )

        graph = CentroidGraph.build(_fit_centroids(distinct, dimensions, settings))
        centroids_bc = embeddings.sparkSession.sparkContext.broadcast(graph.centroids)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dimensions)
                lists, mask = assign_posting_lists(
                    matrix,
                    centroids_bc.value,
                    settings.replicas,
                    settings.boundary_ratio,
                )
                yield batch.append_column(
                    "lists",
                    list_array(lists[mask], lengths_to_offsets(mask.sum(axis=1))),
                )

        postings = checkpoint(
            distinct.mapInArrow(
                assign_lists, f"{distinct.schema.toDDL()}, lists array<bigint>"
            )
        )
        release_materialized(distinct)
        list_counts = aggregate(
            project(postings, list="lists[0]"), ["list"], rows="count(*)"
        ).toArrow()
        sizes = np.zeros(len(graph.centroids), int)
        sizes[list_counts["list"].to_numpy()] = list_counts["rows"].to_numpy()
        return cls(settings, vectors, postings, graph, sizes)

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Probes the lists within ``ratio`` (see :meth:`ratio_for`), and always enough lists to fill the
        result. A query's own id is excluded. Ties are broken by the smaller ``vec_id``.
        """
        routed = self._routed(queries, k, ratio)
        ranked = self._ranked(routed, self.postings, k)
        release_materialized(routed)
        return ranked

    @scratch_scope()
    def distances_per_query(self, queries: DataFrame, k: int, ratio: float) -> float:
        """Return the mean number of postings :meth:`search` compares per query, or 0 if there are no queries."""
        routed = self._routed(queries, k, ratio)
        query_counts, posting_counts = (
            aggregate(
                side.selectExpr("explode(lists) AS list"),
                ["list"],
                **{name: "count(*)"},
            )
            for name, side in (("queries", routed), ("postings", self.postings))
        )
        num_distances = (
            query_counts.join(posting_counts, "list")
            .selectExpr("sum(queries * postings)")
            .first()[0]
        )
        return num_distances / routed.count() if num_distances else 0.0

    def _routed(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return a checkpoint of the queries with the posting ``lists`` to probe."""
        index_bc = queries.sparkSession.sparkContext.broadcast(
            (*self.graph, self.sizes)
        )

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, links, sizes = index_bc.value
            graph = CentroidGraph(centroids, links)
            for batch in batches:
                vectors = _to_matrix(batch["vector"], centroids.shape[1])
                lists = [
                    graph.select(vector, ratio, sizes, k + 1) for vector in vectors
                ]
                yield batch.append_column(
                    "lists", pa.array(lists, pa.list_(pa.int64()))
                )

        valid_queries = self._comparable(queries)
        return checkpoint(
            valid_queries.mapInArrow(
                route, f"{valid_queries.schema.toDDL()}, lists array<bigint>"
            )
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact result that :meth:`search` approximates, using a tiled brute-force scan."""
        sides = (
            add_columns(side, lists="array(0L)")
            for side in (self._comparable(queries), self.postings)
        )
        return self._ranked(*sides, k)

    @scratch_scope()
    def ratio_for(
        self, k: int, target_recall: float = 0.98, sample_size: int = 200
    ) -> float:
        """Return the smallest distance ratio that achieves ``target_recall`` on ``sample_size`` indexed vectors."""
        sample = self.postings.orderBy(xxhash64("vec_id", lit("probe"))).limit(
            sample_size
        )
        sample = checkpoint(project(sample, "vec_id", embedding="vector"))
        ground_truth = self.search_exactly(sample, k).join(
            broadcast(sample.toDF("query_id", "query")), "query_id"
        )
        pairs = (
            self.postings.join(broadcast(ground_truth), "vec_id")
            .select("query", "lists")
            .toArrow()
        )
        centroids = self.graph.centroids
        required_ratios = [1.0]
        for query, lists in zip(
            _to_matrix(pairs["query"], centroids.shape[1]),
            pairs["lists"].to_pylist(),
            strict=True,
        ):
            distances = np.linalg.norm(centroids - query, axis=1)
            if distances.min() > 0:
                required_ratios.append(distances[lists].min() / distances.min())
        return float(np.quantile(required_ratios, target_recall, method="higher")) * (
            1 + 1e-9
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return _usable(queries).filter(
            f"size(vector) = {self.graph.centroids.shape[1]}"
        )

    def _ranked(self, queries: DataFrame, postings: DataFrame, k: int) -> DataFrame:
        """Find each query's nearest distinct vectors in its lists, then join back to the original rows.

        Keeping ``k + 1`` at both steps is enough, since only the query's own row is excluded afterwards.
        """
        with scratch_scope() as scope:
            tiled_queries, tiled_postings = _build_tiles(
                queries, postings, self.settings
            )
            tile_keys = ["shelf", "posting_block", "query_block"]
            tiles = tiled_queries.groupBy(*tile_keys).cogroup(
                tiled_postings.groupBy(*tile_keys)
            )
            schema = "query_id bigint, leader bigint, score double"
            candidates = tiles.applyInArrow(
                lambda left, right: _scan_tile(left, right, k + 1), schema
            )
            candidates = add_columns(
                candidates,
                place="dense_rank() OVER (PARTITION BY query_id ORDER BY score, leader)",
            )
            nearest = scope.keep(
                checkpoint(candidates.filter(f"place <= {k + 1}").distinct())
            )

        vector_window = "OVER (PARTITION BY vector ORDER BY vec_id)"
        vector_ids = add_columns(
            self.vectors, copy=f"row_number() {vector_window}"
        ).filter(f"copy <= {k + 1}")
        vector_ids = checkpoint(
            project(vector_ids, "vec_id", leader=f"first(vec_id) {vector_window}")
        )
        neighbours = join_by_key(nearest, vector_ids, ["leader"], "query_id").filter(
            "vec_id != query_id"
        )
        ranked = add_columns(
            neighbours,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
        )
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    flagged = ground_truth.select(*join_keys).join(
        project(results, *join_keys, hit="1"), join_keys, "left"
    )
    return flagged.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _usable(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, part -> coalesce(abs(part) < double('inf'), false))"
    rows = project(embeddings, "embedding", vec_id="bigint(vec_id)")
    rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )
    return aggregate(rows, ["vec_id"], vector="min(embedding)")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(-1, dimensions)


def _fit_centroids(
    distinct: DataFrame, dimensions: int, settings: IndexSettings
) -> np.ndarray:
    count = distinct.count()
    if not count:
        return np.zeros((1, dimensions))
    num_lists = min(
        max(count // settings.list_rows, math.isqrt(count)), settings.max_lists
    )
    sample_size = max(
        1,
        min(
            num_lists * settings.sample_per_list,
            settings.max_sample_bytes // (8 * dimensions),
        ),
    )
    # Pre-filter on the hash, with a margin, so that each task does not send a full sample to be merged.
    sampled = add_columns(
        distinct, draw=f"shiftrightunsigned(xxhash64(vec_id), 11) / {1 << 53}"
    )
    sampled = (
        sampled.filter(col("draw") < (1.2 * sample_size + 100) / count)
        .orderBy("draw", "vec_id")
        .limit(sample_size)
    )
    sample_matrix = _to_matrix(sampled.toArrow()["vector"], dimensions)
    return fit_balanced_centroids(sample_matrix, min(num_lists, len(sample_matrix)))


def _build_tiles(
    queries: DataFrame, postings: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, DataFrame]:
    """Hash each list group's queries and postings into blocks, replicating rows once per block of the other side.

    A list group (``shelf``) has enough adjacent lists to fill a tile, so a query gets one result set for all of them.
    """
    tile_rows = settings.tile_rows
    list_group = f"list DIV {max(settings.tile_rows // settings.list_rows, 1)}"
    exploded = (
        side.selectExpr("vec_id", "vector", "explode(lists) AS list")
        for side in (queries, postings)
    )
    query_rows, posting_rows = (
        add_columns(side, shelf=list_group) for side in exploded
    )
    sides = project(query_rows, "shelf", asks="true").union(
        project(posting_rows, "shelf", asks="false")
    )
    block_counts = aggregate(
        sides,
        ["shelf"],
        query_blocks=f"ceil(count_if(asks) / {tile_rows})",
        posting_blocks=f"ceil(count_if(NOT asks) / {tile_rows})",
    )
    # At most `max_lists` rows, so this is small enough to broadcast.
    block_counts = checkpoint(
        block_counts.filter("query_blocks > 0 AND posting_blocks > 0")
    )

    def assign_blocks(side: DataFrame, block_col: str, other_col: str) -> DataFrame:
        exprs = {
            block_col: f"pmod(xxhash64(vec_id), {block_col}s)",
            other_col: f"explode(sequence(0, {other_col}s - 1))",
        }
        return project(
            side.join(broadcast(block_counts), "shelf"),
            "shelf",
            "list",
            "vec_id",
            "vector",
            **exprs,
        )

    return assign_blocks(query_rows, "query_block", "posting_block"), assign_blocks(
        posting_rows, "posting_block", "query_block"
    )


def _scan_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest postings across the lists it probes in this tile."""
    query_lists = queries["list"].to_numpy()
    posting_lists = postings["list"].to_numpy()
    results = [
        _scan_list(
            queries.filter(query_lists == list_id),
            postings.filter(posting_lists == list_id),
            k,
        )
        for list_id in np.intersect1d(query_lists, posting_lists)
    ]
    if not results:
        return pa.table(
            {
                "query_id": query_lists[:0],
                "leader": query_lists[:0],
                "score": np.empty(0),
            }
        )
    distinct = (
        pa.concat_tables(results)
        .group_by(["query_id", "leader", "score"], use_threads=False)
        .aggregate([])
    )
    ranked = distinct.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "leader")]
    )
    offsets = segment_offsets(ranked["query_id"].to_numpy())
    return ranked.take(concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k)))


def _scan_list(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest postings, pre-filtering by matrix product with a rounding tolerance."""
    dimensions = len(postings["vector"][0])
    k = min(k, len(postings))
    query_vecs = _to_matrix(queries["vector"], dimensions)
    posting_vecs = _to_matrix(postings["vector"], dimensions)
    query_ids = queries["vec_id"].to_numpy()
    posting_ids = postings["vec_id"].to_numpy()
    # Mean-centre the vectors so the matrix product does not lose precision on near-identical ones.
    centre = posting_vecs.mean(axis=0)
    centred = posting_vecs - centre
    max_sq_norm = np.square(centred).sum(axis=1).max()
    block_size = max(1, MAX_DISTANCE_CELLS // (len(posting_vecs) * dimensions))
    results = []
    for start in range(0, len(query_vecs), block_size):
        block = query_vecs[start : start + block_size]
        sq_distances = squared_distances(block - centre, centred)
        tolerance = 1e-10 * (np.square(block - centre).sum(axis=1) + max_sq_norm)
        rows, columns = np.nonzero(
            ~(
                sq_distances
                > (np.partition(sq_distances, k - 1)[:, k - 1] + tolerance)[:, None]
            )
        )
        scores = np.sqrt(np.square(block[rows] - posting_vecs[columns]).sum(axis=1))
        order = np.lexsort((posting_ids[columns], scores, rows))
        top_k = order[concat_ranges(segment_offsets(rows)[:-1], np.full(len(block), k))]
        results.append(
            (query_ids[start + rows[top_k]], posting_ids[columns[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "leader", "score"],
    )
