"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "kept",
    "spans",
    "shard",
    "size",
    "item",
    "hit",
    "stays",
    "digest",
    "_salt",
    "odd.name",
)
COLLIDING_COLUMNS += ("node", "keeper", "learnt", "block")

EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (None, "a row without an id, but with some words in it"),
    (None, None),
    (9004, "One row that is delivered twice\nwith two lines in it"),
    (9004, "One row that is delivered twice\nwith two lines in it"),
    (9005, "an id with"),
    (9005, "two different texts"),
    (-7, "ÀB ßİ 中文 😀 \x00 <s> tab\tbetween\r"),
    (9006, " ".join(f"long{i % 7001}" for i in range(30_000))),
    (9007, "x" * 20_000),
]

# Longer than the chunk of text that a task processes at a time.
OVERSIZED_ROW = (9008, " ".join(f"vast{i % 9973}" for i in range(70_000)))


def documents(spark: SparkSession, rows: Rows, id_column: str = "doc_id") -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_column: ids, "text": texts}))
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def make_near_duplicate_corpus(
    seed: int, originals: int = 25, vocabulary: int = 300
) -> Rows:
    """Generate clusters of exact, edited and shortened duplicates, including copies of copies, with shuffled ids."""
    rng = random.Random(seed)
    words = [f"{rng.choice('wWé')}{i}" for i in range(vocabulary)] + ["\n"] * (
        vocabulary // 14
    )
    texts = []
    for cluster_index in range(originals):
        cluster = [rng.choices(words, k=rng.choice([2, 4, 12, 40, 90, 200]))]
        for _ in range(40 if cluster_index % 10 == 3 else rng.randrange(5)):
            variant = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                position = rng.randrange(len(variant) + 1)
                variant[position : position + rng.randrange(2)] = rng.choices(
                    words, k=rng.randrange(3)
                )
            cluster.append(variant)
        texts += [" ".join(member) for member in cluster]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True))


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
