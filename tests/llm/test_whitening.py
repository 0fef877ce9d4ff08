from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from candleodds.llm.queries import whitened_embeddings
from candleodds.llm.whitening import WhiteningModel

COLLIDING_COLUMNS = (
    "row",
    "vector",
    "position",
    "mark",
    "block",
    "product",
    "whitened",
    "odd.name",
)
INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan] * 5, [0.0, -math.inf]]


def embeddings(spark, vectors):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    df = spark.createDataFrame(
        table.append_column("embedding", pa.array(vectors, pa.list_(pa.float64())))
    )
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def reference_whitening(vectors, n_components):
    """Compute whitened coordinates (up to sign) and explained variance ratios using SVD."""
    distinct = np.unique(vectors, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - distinct.mean(axis=0))
        @ axes[:n_components].T
        / singular_values[:n_components]
        * len(distinct) ** 0.5
    )
    return whitened, (singular_values**2 / (singular_values**2).sum())[:n_components]


def test_reloaded_model_matches_numpy_svd(spark, any_size, tmp_path):
    rng = np.random.default_rng(0)
    samples = (rng.normal(size=(203, 5)) @ rng.normal(size=(5, 5))).tolist()
    valid_vectors = [
        *samples,
        *[samples[0]] * 100,
        [3.0, 1.0],
        [3.0, 1.0, 0.0, 0.0, 0.0],
        [],
    ]
    df = embeddings(spark, valid_vectors + INVALID_VECTORS)
    WhiteningModel.fit(df, components=3, block_entries=50).save(
        spark, str(tmp_path / "model")
    )
    model = WhiteningModel.load(spark, str(tmp_path / "model"))
    whitened_df = model.transform(df, block_entries=35)

    expected, variance_ratios = reference_whitening(
        np.array([vector + [0] * (5 - len(vector)) for vector in valid_vectors]), 3
    )
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    assert whitened_df.columns == df.columns and actual[len(valid_vectors) :] == [
        None
    ] * len(INVALID_VECTORS)
    np.testing.assert_allclose(
        actual[: len(valid_vectors)],
        expected * np.sign(expected[0] * actual[0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(model.explained, variance_ratios)
    assert model.count == 205 and model.identity_error(whitened_df) < 1e-12


def test_collinear_vectors_with_large_offset_yield_one_exact_component(spark):
    df = embeddings(
        spark, [[1e9 + 3 * step, 1e9 - 4 * step, 1e9] for step in (-1, 0, 1)]
    )
    model = WhiteningModel.fit(df)
    np.testing.assert_allclose(model.axes.T, [[-0.6, 0.8, 0]], atol=1e-12)
    np.testing.assert_allclose(model.variances, [50 / 3])


def test_identical_vectors_yield_no_components(spark):
    model = WhiteningModel.fit(embeddings(spark, [[0.1, 0.7]] * 3))
    whitened_df = model.transform(embeddings(spark, [[0.1, 0.7], [1.0, 2.0, 3.0]]))
    assert [row.whitened for row in whitened_df.orderBy("vec_id").collect()] == [
        [],
        None,
    ]


def test_whitened_embeddings_query_whitens_quantised_vectors(spark, tables):
    source_table = pq.read_table(tables / "sf0.001/embeddings.parquet").sort_by(
        "vec_id"
    )
    quantised = np.floor(256 * np.array(source_table["embedding"].to_pylist())).astype(
        np.int64
    )
    distinct = np.unique(quantised, axis=0)
    result = (
        whitened_embeddings(spark, str(tables / "sf0.001"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }

    expected, variance_ratios = reference_whitening(quantised, 4)
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"], np.broadcast_to(variance_ratios, expected.shape)
    )
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantised - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert actual["identity_error"].max() < 1e-12
