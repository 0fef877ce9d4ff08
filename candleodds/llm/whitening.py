"""PCA whitening of embeddings on MLlib's distributed block matrices.

Centred vectors are packed into indexed blocks of whole rows within each partition. Multiplying that
matrix's transpose by the matrix gives the scatter matrix, which has dimension squared entries and is
decomposed on the driver. A second block multiplication, by the whitening matrix, projects the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row, SparkSession

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.llm.arrays import list_array
from candleodds.llm.corpus import checkpoint, unwrap_rows, wrap_rows
from candleodds.models.history import (
    PARTIAL_TOTALS_SCHEMA,
    merge_partial_totals,
    to_partial_totals,
)
from candleodds.sources.scratch import keeping_result, scratch_scope
from candleodds.sources.small import create_local_df

# Entries per block. Arrays of half a megabyte or more are expensive for the JVM garbage collector.
BLOCK_ENTRIES = 48_000

# Number of blocks from each operand that one multiplication task holds.
_BLOCKS_PER_TASK = 24

# Components below this fraction of the largest variance are rounding noise and must not be amplified.
_MIN_VARIANCE_RATIO = 1e-10

_IS_VALID_VECTOR = (
    "coalesce(forall(vector, entry -> abs(entry) < double('inf')), false)"
)
_SAVED_MODEL_SCHEMA = {"count": "bigint", "total_variance": "double"} | dict.fromkeys(
    ("sums", "variances", "axes"), "array<double>"
)


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal ``axes`` (as columns) of ``count`` vectors, and the ``variances`` along them."""

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        rows: DataFrame,
        components: int | None = None,
        column: str = "embedding",
        block_entries: int = BLOCK_ENTRIES,
    ) -> WhiteningModel:
        """Fit up to ``components`` principal axes (all by default) to the distinct vectors in ``column``.

        Vectors are deduplicated so that frequent ones cannot bias the axes. Vectors that are null or contain
        a null or non-finite entry are excluded, and shorter ones are zero-padded. Zero-variance axes are
        dropped, so a single vector or empty input yields no axes. Each axis is signed so that its
        largest-magnitude entry is positive; LAPACK breaks ties between equal variances. Other columns are ignored.
        """
        vectors = project(rows, vector=_as_doubles(column)).filter(_IS_VALID_VECTOR)
        dimension = vectors.selectExpr("max(size(vector))").first()[0] or 0
        count, sums, covariance = 0, np.zeros(0), np.zeros((0, 0))
        if dimension:
            blocks = _RowBlocks(
                project(vectors, vector=_zero_pad(dimension)).distinct(),
                dimension,
                block_entries,
            )
            count, sums = blocks.count, blocks.sums()
            covariance = blocks.scatter(sums / count) / count
        variances, axes = (
            np.flip(part, axis=-1) for part in np.linalg.eigh(covariance)
        )
        top_indices = np.flatnonzero(
            variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
        )[:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            count,
            sums,
            float(covariance.trace()),
            variances[top_indices],
            axes[:, top_indices] * signs,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    @keeping_result
    def transform(
        self,
        rows: DataFrame,
        column: str = "embedding",
        block_entries: int = BLOCK_ENTRIES,
    ) -> DataFrame:
        """Add ``whitened``: each vector centred, projected onto the axes and scaled to unit variance.

        The result is null for vectors that :meth:`fit` would exclude or that exceed the fitted dimension. All
        rows and other columns are preserved, including duplicates, and empty input produces empty output.
        """
        dimension, components = self.axes.shape
        wrapped = wrap_rows(rows, vector=_as_doubles(column))
        is_valid = f"({_IS_VALID_VECTOR} AND size(vector) <= {dimension})"
        valid_rows = add_columns(
            wrapped.filter(is_valid),
            vector=_zero_pad(dimension),
            mark="monotonically_increasing_id()",
        )
        rows_with_id = checkpoint(valid_rows)
        if (
            components
            and (
                blocks := _RowBlocks(
                    rows_with_id.select("vector", "mark"), dimension, block_entries
                )
            ).count
        ):
            products = blocks.times(
                self.sums / self.count, self.axes / np.sqrt(self.variances)
            )
            projected = rows_with_id.drop("vector").join(products, "mark")
        else:
            projected = add_columns(
                rows_with_id, product="CAST(array() AS array<double>)"
            )
        return unwrap_rows(
            union_by_name(projected, wrapped.filter(f"NOT {is_valid}")),
            whitened="product",
        )

    def identity_error(self, whitened: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        The covariance is computed over the distinct vectors in the output of :meth:`transform`. On the training
        data the result is rounding error; on new data it measures drift. Returns 0 if there are no vectors.
        """
        dimension, components = self.axes.shape
        pairs = project(
            whitened.filter("whitened IS NOT NULL"),
            "whitened",
            vector=_as_doubles(column),
        )
        # Deduplicate on two 64-bit hashes to avoid shuffling the input vector.
        hashes = {
            f"hash{seed}": f"xxhash64({seed}, {_zero_pad(dimension)})"
            for seed in range(2)
        }
        distinct = aggregate(
            project(pairs, "whitened", **hashes), list(hashes), vector="first(whitened)"
        )
        moments = merge_partial_totals(
            distinct.select("vector").mapInArrow(
                partial(_compute_moments, components), PARTIAL_TOTALS_SCHEMA
            )
        )
        if not moments:
            return 0.0
        averages = moments[0].reshape(components + 1, -1) / moments[0][0]
        covariance = averages[1:, 1:] - np.outer(averages[0, 1:], averages[0, 1:])
        return float(np.abs(covariance - np.eye(components)).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        arrays = {
            name: getattr(self, name).ravel() for name in ("sums", "variances", "axes")
        }
        create_local_df(
            spark, [vars(self) | arrays], _SAVED_MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by :meth:`save`."""
        count, total_variance, sums, variances, axes = (
            spark.read.parquet(path).select(*_SAVED_MODEL_SCHEMA).first()
        )
        axes = np.reshape(axes, (len(sums), len(variances)))
        return cls(count, np.array(sums), total_variance, np.array(variances), axes)


def _as_doubles(column: str) -> str:
    return f"CAST(`{column}` AS array<double>)"


def _zero_pad(dimension: int) -> str:
    return f"concat(vector, array_repeat(0D, {dimension} - size(vector)))"


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _compute_moments(
    dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sums and sums of products for each batch of already centred vectors."""
    for batch in filter(len, batches):
        augmented = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["vector"], dimension)]
        )
        yield to_partial_totals({0: augmented.T @ augmented})


def _to_dense_matrix(block: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*block.shape, block.ravel("F"))


def _multiply(left: BlockMatrix, right: BlockMatrix, num_splits: int) -> BlockMatrix:
    """Multiply with the inner dimension split across ``num_splits`` tasks, an option only MLlib's JVM API exposes."""
    product = left._java_matrix_wrapper.call(
        "multiply", right._java_matrix_wrapper._java_model, num_splits
    )
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


class _RowBlocks:
    """A checkpointed tall matrix holding each row's ``vector`` and optional row ID (``mark``).

    Each task packs its own partition, so no sort or shuffle is needed. Short or missing blocks represent
    rows of zeros, which do not affect any product.
    """

    def __init__(self, rows: DataFrame, dimension: int, block_entries: int):
        self.spark = rows.sparkSession
        self.dimension = dimension
        self.height = max(block_entries // dimension, 1)
        schema = "height bigint, values array<double>, entries binary, marks binary"
        packed = rows.mapInArrow(partial(_pack_blocks, self.height, dimension), schema)
        # The lower 33 bits of monotonically_increasing_id() are the row number within the partition.
        packed = add_columns(
            packed,
            task="spark_partition_id()",
            turn=f"monotonically_increasing_id() % {1 << 33}",
        )
        packed = checkpoint(packed, packed=True)
        shape_exprs = (
            "coalesce(sum(height), 0)",
            "count(*)",
            "coalesce(max(task), 0) + 1",
            "coalesce(max(turn), 0) + 1",
        )
        self.count, num_blocks, num_partitions, max_partition_blocks = (
            packed.selectExpr(*shape_exprs).first()
        )
        self.blocks, self.rows = (
            add_columns(packed, block=f"turn * {num_partitions} + task"),
            num_partitions * max_partition_blocks * self.height,
        )
        self.tasks = max(
            math.ceil(num_blocks / _BLOCKS_PER_TASK),
            min(num_blocks, self.spark.sparkContext.defaultParallelism),
        )

    def sums(self) -> np.ndarray:
        """Return the element-wise sum of all rows."""
        return merge_partial_totals(project(self.blocks, "values", key="0"))[0]

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ X`` for the centred matrix. Each task multiplies a few blocks, and the results are summed."""
        with self._centred(mean, lanes=1) as matrix:
            return (
                _multiply(matrix.transpose(), matrix, self.tasks)
                .toLocalMatrix()
                .toArray()
            )

    def times(self, mean: np.ndarray, factor: np.ndarray) -> DataFrame:
        """Multiply the centred rows by ``factor`` and checkpoint each row's ``mark`` and ``product``.

        MLlib distributes a product with one block column over only the square root of the task count, and each
        of those tasks would hold all its blocks in memory. To avoid this, the blocks are staggered across that
        many block columns (``lanes``), each with a copy of ``factor``. The product is unchanged, and every block
        column gets its own tasks.
        """
        lanes = math.isqrt(self.tasks - 1) + 1
        width = factor.shape[1]
        factor_blocks = self.spark.sparkContext.parallelize(range(lanes), 1).map(
            lambda lane: ((lane, 0), _to_dense_matrix(factor))
        )
        stacked = BlockMatrix(
            factor_blocks, self.dimension, width, lanes * self.dimension, width
        )
        with self._centred(mean, lanes) as matrix:
            blocks = _multiply(matrix, stacked, lanes).blocks
            packed = blocks.map(
                lambda block: (block[0][0], block[1].toArray().tobytes("C"))
            )
            products = self.spark.createDataFrame(
                packed, "block bigint, products binary", verifySchema=False
            )
            products_with_ids = products.join(
                self.blocks.select("block", "marks").hint("merge"), "block"
            )
            return checkpoint(
                products_with_ids.mapInArrow(
                    partial(_unpack_products, width),
                    "mark bigint, product array<double>",
                )
            )

    @contextmanager
    def _centred(self, mean: np.ndarray, lanes: int) -> Iterator[BlockMatrix]:
        """Yield the mean-centred matrix, cached as memory allows because a multiplication reads it several times."""

        def to_indexed_block(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
            return (row.block, row.block % lanes), _to_dense_matrix(
                np.frombuffer(row.entries).reshape(-1, len(mean)) - mean
            )

        blocks = self.blocks.select("block", "entries").rdd.map(to_indexed_block)
        matrix = BlockMatrix(
            blocks, self.height, self.dimension, self.rows, lanes * self.dimension
        ).cache()
        try:
            yield matrix
        finally:
            matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _pack_blocks(
    height: int, dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), height):
            rows = batch[start : start + height]
            entries = _to_matrix(rows["vector"], dimension)
            row_ids = (
                rows["mark"].to_numpy().tobytes()
                if "mark" in rows.column_names
                else b""
            )
            block = {
                "height": len(rows),
                "values": entries.sum(axis=0),
                "entries": entries.tobytes(),
                "marks": row_ids,
            }
            yield pa.RecordBatch.from_pylist([block])


def _unpack_products(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            row_ids = np.frombuffer(block["marks"], np.int64)
            products = list_array(
                np.frombuffer(block["products"]), width * np.arange(len(row_ids) + 1)
            )
            yield pa.record_batch({"mark": row_ids, "product": products})
