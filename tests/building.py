"""Helpers for building test inputs. All generated rows are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candleodds.models.scoring import BROADCAST_VERSIONS_SETTING
from candleodds.operators.skew import SLICE_ROWS_SETTING
from candleodds.sources import schemas
from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import SMALL_INPUT_SETTING
from candleodds.sources.small import create_local_df

BASE_CANDLE_TS = 1_740_787_200

# Force small inputs through the large-input code paths: staging, slicing and no broadcast of model versions.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    SLICE_ROWS_SETTING: "25",
    BROADCAST_VERSIONS_SETTING: "0",
}

_NON_NULL_COLUMNS = {
    "feed_messages": {"seq", "series", "venue", "received_at"},
    "market_responses": {"seq", "series", "candle_ts", "received_at"},
    "bar_pages": {"seq", "series", "venue", "candle_ts", "received_at"},
    "bar_history": set(schemas.BARS),
    "tick_buffer": {"seq", "series", "market_id", "datetime"},
    "tick_archive": {"seq", "series", "market_id", "datetime"},
    "resolution_files": {"seq", "file_name", "resolved_at"},
    "trade_ledger": {"trade_id", "market_id", "opened_at"},
    "model_versions": set(schemas.MODEL_VERSIONS)
    - {"metrics", "feature_importance", "artifact"},
    "predict_requests": {"request_id", "requested_at"},
    "strategy_configs": {"strategy_id", "strategy_type"},
    "filter_scenarios": {"scenario_id"},
}
_SKEWED_KEYS = {
    "tick_archive": "market_id",
    "tick_buffer": "market_id",
    "trade_ledger": "opened_at",
}
_TABLES_ALLOWING_DUPLICATES = ("feed_messages", "bar_history")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def at(offset_seconds: float) -> datetime:
    """Return the UTC timestamp ``offset_seconds`` after ``BASE_CANDLE_TS``."""
    return datetime.fromtimestamp(BASE_CANDLE_TS, UTC) + timedelta(
        seconds=offset_seconds
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, *rows: Mapping[str, Any], **shared: Any
) -> DataFrame:
    """Build a DataFrame from partial rows. By default, rows are one second apart in the same market and series."""

    def get_defaults(index: int) -> dict[str, Any]:
        timestamps = dict.fromkeys(("datetime", "received_at", "opened_at"), at(index))
        return timestamps | {
            "seq": index,
            "trade_id": f"t{index}",
            "series": "s",
            "market_id": "m",
            "candle_ts": BASE_CANDLE_TS,
        }

    return create_local_df(
        spark,
        (get_defaults(index) | shared | dict(row) for index, row in enumerate(rows)),
        schema,
    )


def append_rows(
    data: Dataset, table: str, *rows: Mapping[str, Any], **shared: Any
) -> None:
    """Build rows with :func:`make_df` and append them to an input table as a new Parquet file."""
    table_dir = Path(data.path(table))
    file_count = len(list(table_dir.iterdir()))
    rows = (
        {"seq": 1_000 * file_count + index} | dict(row)
        for index, row in enumerate(rows)
    )
    df = make_df(data.spark, schemas.INPUT_TABLES[table], *rows, **shared)
    pq.write_table(df.toArrow(), table_dir / f"{file_count}.parquet")


def signal(market_id: str, outcome: bool, offset_seconds: float) -> dict[str, Any]:
    """Build a ``resolution_files`` row."""
    body = json.dumps({"market_id": market_id, "resolved_yes_gamma": outcome})
    return {
        "file_name": f"{market_id}.json",
        "resolved_at": at(offset_seconds),
        "body": body,
    }


def make_response(
    market_id: str, candle_index: int, offset_seconds: float, yes_price: str = "0.5"
) -> dict[str, Any]:
    """Build a ``market_responses`` row for the candle at ``candle_index``. The YES token id is ``<market_id>-yes``."""
    tokens = [f"{market_id}-yes", f"{market_id}-no"]
    array_fields = {
        "outcomes": ["Up", "Down"],
        "clobTokenIds": tokens,
        "outcomePrices": [yes_price, "0.5"],
    }
    payload = json.dumps(
        {"conditionId": market_id}
        | {name: json.dumps(items) for name, items in array_fields.items()}
    )
    return {
        "candle_ts": BASE_CANDLE_TS + 300 * candle_index,
        "received_at": at(offset_seconds),
        "payload": payload,
    }


def quotes(market_id: str, offset_seconds: float, yes_price: float) -> dict[str, Any]:
    """Build a ``feed_messages`` row that quotes both tokens of a market from :func:`make_response`."""
    prices = {f"{market_id}-yes": yes_price, f"{market_id}-no": 1 - yes_price}
    events = [
        {"event_type": "price_change", "asset_id": token, "price": price}
        for token, price in prices.items()
    ]
    return {
        "venue": "operator",
        "received_at": at(offset_seconds),
        "payload": json.dumps(events),
    }


def values(df: DataFrame, *columns: str, order: str | None = None) -> list:
    """Collect ``columns`` as a list of tuples, or as plain values if there is only one column."""
    table = (df.orderBy(*order.split()) if order else df).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def _add_unaligned_listings(responses: pa.Table) -> pa.Table:
    """Add a second listing for every market, shifted 77 seconds later."""
    shifted = responses.to_pandas()
    shifted[["seq", "candle_ts"]] += [len(shifted) + shifted.seq.max(), 77]
    shifted["received_at"] += timedelta(seconds=77)
    return pa.concat_tables(
        [responses, pa.Table.from_pandas(shifted, responses.schema)]
    )


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Write shuffled copies of the tables with random nulls, duplicates and hot keys covering a third of the rows."""
    rng = np.random.default_rng(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "market_responses":
            table = _add_unaligned_listings(table)
        row_indices = np.arange(table.num_rows)
        columns = {}
        for column in table.column_names:
            source_indices = (
                np.where(rng.random(len(row_indices)) < 1 / 3, 0, row_indices)
                if column == _SKEWED_KEYS.get(name)
                else row_indices
            )
            null_mask = rng.random(len(row_indices)) < (
                0 if column in non_null_columns else 0.04
            )
            columns[column] = table[column].take(
                pa.array(source_indices, mask=null_mask)
            )
        duplicate_indices = rng.choice(
            row_indices,
            len(row_indices) // 10 if name in _TABLES_ALLOWING_DUPLICATES else 0,
        )
        pq.write_table(
            pa.table(columns).take(
                rng.permutation(np.append(row_indices, duplicate_indices))
            ),
            target_dir / f"{name}.parquet",
        )
    return target_dir
