"""Readers, published tables and scratch space."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candleodds.plans.conforming import conform_tick_archive
from candleodds.sources import schemas
from candleodds.sources.ledgers import read_ledger
from candleodds.sources.readers import (
    Dataset,
    read_parquet,
    read_signal_folder,
    stream_parquet,
)
from candleodds.sources.scratch import get_checkpoint_root, scratch_scope, materialize
from candleodds.sources.tables import by_date
from tests.building import at, make_df, values

DAY = 86_400
NOTES_SCHEMA = {"key": "string", "datetime": "timestamp", "note": "string"}


@pytest.fixture
def notes(out):
    return out.table("notes", NOTES_SCHEMA, by_date("datetime"))


def _make_notes_df(spark, *rows):
    return make_df(
        spark,
        NOTES_SCHEMA,
        *(
            {"key": key, "datetime": at(DAY * day), "note": note}
            for key, day, note in rows
        ),
    )


def _write(path: Path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, notes, any_size):
    notes.upsert(
        _make_notes_df(
            spark,
            ("a", 0, "old"),
            ("a", 0, "older"),
            ("b", 0, "kept"),
            ("c", 1, "kept"),
        ),
        ["key"],
    )
    notes.upsert(_make_notes_df(spark, ("d", 1, "added")), ["key"])
    assert notes.superseded() == []
    notes.upsert(_make_notes_df(spark, ("a", 0, "new")), ["key"])
    assert values(notes.read(), "note", order="key") == ["new", "kept", "kept", "added"]
    assert [path.rpartition("/")[2] for path in notes.superseded()] == [
        "utc_date=2025-03-01"
    ]
    assert values(notes.read(lambda date: date > "2025-03-01"), "key", order="key") == [
        "c",
        "d",
    ]


def test_upsert_deletes_in_scope_keys_missing_from_source(spark, notes):
    notes.append(_make_notes_df(spark, ("a", 0, "gone"), ("b", 1, "kept")))
    notes.upsert(
        _make_notes_df(spark), ["key"], scope=_make_notes_df(spark, ("a", 0, None))
    )
    assert values(notes.read(), "key") == ["b"]


def test_tagged_append_is_idempotent_and_compaction_preserves_rows(spark, notes):
    for tag in ("one", "one", "two"):
        notes.append(_make_notes_df(spark, (tag, 0, None)), tag)
    notes.compact().append(_make_notes_df(spark, ("replayed", 0, None)), "two")
    assert values(notes.read(), "key", order="key") == ["one", "two"]
    assert len(notes.superseded()) == 2


def test_uncommitted_write_is_not_visible_to_readers(spark, notes):
    notes.replace(_make_notes_df(spark, ("a", 0, "first")))
    uncommitted_file = Path(
        notes.folder.path,
        "version=000002-full",
        "utc_date=2025-03-01",
        "part-0.parquet",
    )
    _write(uncommitted_file, key=["half"])
    assert values(notes.read(), "key") == ["a"]
    assert values(
        notes.replace(_make_notes_df(spark, ("b", 0, "second"))).read(), "key"
    ) == ["b"]
    assert uncommitted_file.exists()


def test_published_table_supports_batch_but_not_streaming_reads(spark, notes):
    notes.replace(_make_notes_df(spark, ("a", 0, "old"))).replace(
        _make_notes_df(spark, ("b", 0, "new"))
    )
    assert values(read_parquet(spark, notes.folder.path, NOTES_SCHEMA), "key") == ["b"]
    with pytest.raises(ValueError, match="published table"):
        stream_parquet(spark, notes.folder.path, NOTES_SCHEMA)


def test_json_snapshot_preserves_microseconds_and_nulls_and_tolerates_corruption(
    spark, out
):
    snapshot = out.latest_ticks()
    assert snapshot.read().count() == 0
    snapshot.replace(
        make_df(
            spark,
            schemas.TICK_SNAPSHOT,
            {"datetime": at(1.000001), "yes_price": 0.1 + 0.2},
        ).coalesce(1)
    )
    assert values(snapshot.read(), "datetime", "yes_price") == [
        (at(1.000001), 0.1 + 0.2)
    ]
    record = json.loads(
        next(Path(snapshot.folder.path).rglob("part-*.json")).read_text()
    )
    assert (record["datetime"], record["no_price"]) == (
        "2025-03-01T00:00:01.000001Z",
        None,
    )

    # Simulate a truncated snapshot.
    corrupt_dir = Path(snapshot.folder.path, "version=000009-full")
    corrupt_dir.mkdir()
    (corrupt_dir / "part-0.json").write_text('{"series": "s", "se')
    (corrupt_dir / "_SUCCESS").touch()
    assert snapshot.read().collect() == []


def test_tick_files_with_different_schema_versions_read_as_one_table(spark, tmp_path):
    archive_dir = tmp_path / "tick_archive.parquet"
    dataset = Dataset(spark, tmp_path)
    assert dataset.read("tick_archive").count() == 0
    _write(
        archive_dir / "old.parquet",
        market_id=["old"],
        btc_usd=pa.array([1.5], pa.float32()),
        yes_price=[float("nan")],
    )
    _write(
        archive_dir / "2025" / "new.parquet",
        market_id=["new"],
        btc_binance=[2.5],
        yes_price=[0.5],
    )
    _write(archive_dir / "unfinished.parquet.tmp", market_id=["unfinished"])
    # Simulate a corrupt file by writing non-Parquet content.
    (archive_dir / "corrupt.parquet").write_text("rubbish")
    ticks = dataset.read("tick_archive")
    assert values(
        ticks, "market_id", "btc_usd", "btc_binance", "yes_price", order="market_id"
    ) == [
        ("new", None, 2.5, 0.5),
        ("old", 1.5, None, None),
    ]
    ((path, size),) = values(
        dataset.skipped_files("tick_archive"), "file_path", "size_bytes"
    )
    assert (path.rpartition("/")[2], size) == ("corrupt.parquet", 7)


def test_rounding_restores_float32_quotes(spark, tmp_path, out):
    _write(
        tmp_path / "tick_archive.parquet",
        datetime=[at(0)],
        yes_price=pa.array([0.19], pa.float32()),
    )
    assert (
        values(conform_tick_archive(Dataset(spark, tmp_path), out), "yes_price")[0]
        < 0.19
    )
    assert values(
        conform_tick_archive(Dataset(spark, tmp_path), out, quote_places=4), "yes_price"
    ) == [0.19]


def test_legacy_ledgers_default_strategy_id_by_path_and_support_filters(
    spark, tmp_path
):
    times = [at(0), at(10), at(20)]
    _write(
        tmp_path / "old" / "a.parquet",
        trade_id=["old"],
        opened_at=times[:1],
        pct_change_open=[0.5],
        pnl=[1.0],
        resolved_yes=[True],
    )
    _write(
        tmp_path / "new" / "b.parquet",
        trade_id=["stopped", "open"],
        opened_at=times[1:],
        strategy_id=["own", ""],
        pnl=[-0.2, None],
    )
    paths = {str(tmp_path / "old"): "empirical", str(tmp_path / "new"): "fallback"}
    assert values(
        read_ledger(spark, paths),
        "strategy_id",
        "pct_change_binance",
        order="opened_at",
    ) == [
        ("empirical", 0.5),
        ("own", None),
        ("fallback", None),
    ]
    assert values(read_ledger(spark, paths, "outcome"), "trade_id") == ["old"]
    assert values(read_ledger(spark, paths, "pnl", since=at(10)), "trade_id") == [
        "stopped"
    ]


def test_signal_folder_reads_as_table(spark, tmp_path):
    (tmp_path / "resolved_m.json").write_text('{\n"market_id": "m"\n}')
    files = read_signal_folder(spark, str(tmp_path))
    assert dict(files.dtypes) == schemas.RESOLUTION_FILES
    assert values(files, "file_name", "body") == [
        ("resolved_m.json", '{\n"market_id": "m"\n}')
    ]


def test_materialized_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_checkpoint_root(spark).removeprefix("file:") in file
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 3
