"""Track open trades in Spark's state store, from their arrival until their market has settled.

Each market's state holds its trades, its quotes and its earliest signal, so exits depend only on event
time, not on arrival order across the three streams. An event-time timer then *releases* the market,
evicting its state. A market with too many rows for a single task is released immediately. If more rows
arrive for a released market, downstream consumers must compute its exits elsewhere.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from candleodds.functions import clock
from candleodds.functions.expressions import project
from candleodds.operators.kernels import find_previous_at_most
from candleodds.operators.trading import IS_GUARDED
from candleodds.sources.schemas import LEDGER, to_ddl
from candleodds.streaming.runner import merged

PandasBatches = Iterator[pd.DataFrame]

_QUOTE_DTYPE = np.dtype([("at", "<i8"), ("seq", "<i8"), ("level", "<f8")])
_LOSSLESS_JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
)
_OUTPUT_SCHEMA = {
    "market_id": "string",
    "trade": "string",
    "stop_micros": "bigint",
    "stop_price": "double",
    "outcome_micros": "bigint",
    "outcome": "boolean",
}


class StateRetention(NamedTuple):
    """How long a market's state is retained after its signal or, if it has none, after its last row.

    The state is evicted immediately once its row count exceeds ``most_rows``.
    """

    settled_seconds: int = clock.HOUR_SECONDS
    unsettled_seconds: int = 30 * clock.DAY_SECONDS
    most_rows: int = 20_000


class _MarketState(NamedTuple):
    """A market's row count, latest event time, earliest signal, eviction timer and checksum of the last emitted exits."""

    rows: int = 0
    last_at: int = 0
    signal_at: int | None = None
    signal_seq: int | None = None
    outcome: bool | None = None
    release_millis: int | None = None
    reported: int | None = None


_MARKET_STATE_DDL = to_ddl(
    dict.fromkeys(_MarketState._fields, "bigint") | {"outcome": "boolean"}
)


def track_positions(
    trades: DataFrame, ticks: DataFrame, signals: DataFrame, retention: StateRetention
) -> DataFrame:
    """Build a stream of position updates from streams of open trades with their stops, quoted ticks and signals.

    Whenever an exit in a market changes, each of its trades is emitted as a row of ``kind`` ``position``, with
    ``stop_at``, ``stop_price``, ``outcome`` and ``outcome_at``. Evicting a market's state emits a ``released`` row.
    """
    # The watermark follows the slower of ticks and signals. It only drives the timers: event times
    # are passed downstream as integers, so Spark does not drop late rows.
    ticks = ticks.withWatermark("datetime", "0 seconds")
    signals = signals.withWatermark("resolved_at", "0 seconds")
    events = merged(
        trade=project(
            trades,
            "market_id",
            at="unix_micros(opened_at)",
            level=f"IF({IS_GUARDED}, yes_price - stop_loss_delta, NULL)",
            trade=f"to_json(struct({', '.join(LEDGER)}), {_LOSSLESS_JSON_OPTIONS})",
        ),
        tick=project(
            ticks, "market_id", "seq", at="unix_micros(datetime)", level="yes_price"
        ),
        signal=project(
            signals,
            "market_id",
            "seq",
            at="unix_micros(resolved_at)",
            outcome="resolved_yes",
        ),
    ).fillna(0, ["at", "seq"])
    capped_events = events.mapInArrow(
        partial(_limit_rows_per_market, retention.most_rows),
        to_ddl(dict(events.dtypes)),
    )
    processor = _PositionProcessor(retention)
    changes = capped_events.groupBy("market_id").transformWithStateInPandas(
        processor, to_ddl(_OUTPUT_SCHEMA), "append", "eventTime"
    )
    return project(
        changes.selectExpr(
            "*",
            f"from_json(trade, '{to_ddl(LEDGER)}', {_LOSSLESS_JSON_OPTIONS}) AS parsed",
        ),
        "market_id",
        *(f"parsed.{name}" for name in LEDGER if name != "market_id"),
        *("stop_price", "outcome"),
        stop_at="IF(stop_price IS NOT NULL, timestamp_micros(stop_micros), NULL)",
        outcome_at="timestamp_micros(outcome_micros)",
        kind="IF(trade IS NULL, 'released', 'position')",
    )


def _limit_rows_per_market(
    most_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop a market's remaining rows before the shuffle once this task alone has emitted enough to trigger eviction."""
    emitted_counts, hot_keys = Counter(), []
    for batch in batches:
        batch = batch.filter(
            pc.invert(
                pc.is_in(
                    batch["market_id"], pa.array(hot_keys, batch["market_id"].type)
                )
            )
        )
        batch_counts = dict(
            zip(
                *(
                    column.to_pylist()
                    for column in pc.value_counts(batch["market_id"]).flatten()
                )
            )
        )
        emitted_counts.update(batch_counts)
        hot_keys += [
            market_id
            for market_id in batch_counts
            if emitted_counts[market_id] > most_rows
        ]
        yield batch


class _PositionProcessor(StatefulProcessor):
    def __init__(self, retention: StateRetention):
        self._retention = retention

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._market = handle.getValueState("market", _MARKET_STATE_DDL)
        self._trades = handle.getListState(
            "trades", "at bigint, level double, trade string"
        )
        self._quotes = handle.getListState("quotes", "packed binary")

    def handleInputRows(
        self, key: tuple, rows: PandasBatches, timerValues: TimerValues
    ) -> PandasBatches:
        previous_state = _MarketState(*self._market.get() or ())
        state, batches = previous_state, []
        for batch in rows:
            state = _update_market_state(state, batch)
            if state.rows > self._retention.most_rows:
                self._set_timer(previous_state.release_millis, None)
                yield self._release(key)
                return
            batches.append(batch)
        trades, quotes = self._store(pd.concat(batches), is_new=not previous_state.rows)

        stop_quotes = _find_first_stop_quotes(trades, quotes)
        state = state._replace(
            reported=zlib.crc32(
                stop_quotes.tobytes() + f"{state.signal_at} {state.outcome}".encode()
            ),
            release_millis=self._release_millis(state),
        )
        self._set_timer(previous_state.release_millis, state.release_millis)
        self._market.update(tuple(state))
        if trades and state.reported != previous_state.reported:
            columns = (
                [trade for *_, trade in trades],
                stop_quotes["at"],
                stop_quotes["level"],
                state.signal_at,
                state.outcome,
            )
            yield pd.DataFrame(dict(zip(_OUTPUT_SCHEMA, (*key, *columns))))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> PandasBatches:
        yield self._release(key)

    def _store(
        self, batch: pd.DataFrame, is_new: bool
    ) -> tuple[list[tuple], np.ndarray]:
        """Append a batch's trades and quotes to the market's list state, and return all stored trades and quotes."""
        trades, quote_chunks = (
            ([], [])
            if is_new
            else (list(self._trades.get()), [chunk for (chunk,) in self._quotes.get()])
        )
        if new_trades := list(
            batch.loc[batch.kind == "trade", ["at", "level", "trade"]].itertuples(
                index=False, name=None
            )
        ):
            self._trades.appendList(new_trades)
        if (
            chunk := batch.loc[batch.kind == "tick", list(_QUOTE_DTYPE.names)]
            .to_records(index=False)
            .tobytes()
        ):
            self._quotes.appendValue((chunk,))
        return trades + new_trades, np.frombuffer(
            b"".join([*quote_chunks, chunk]), _QUOTE_DTYPE
        )

    def _release_millis(self, state: _MarketState) -> int:
        if state.signal_at is None:
            return state.last_at // 1_000 + 1_000 * self._retention.unsettled_seconds
        return state.signal_at // 1_000 + 1_000 * self._retention.settled_seconds

    def _set_timer(self, old_millis: int | None, new_millis: int | None) -> None:
        if old_millis not in (None, new_millis):
            self._handle.deleteTimer(old_millis)
        if new_millis not in (None, old_millis):
            self._handle.registerTimer(new_millis)

    def _release(self, key: tuple) -> pd.DataFrame:
        for state in (self._market, self._trades, self._quotes):
            state.clear()
        return pd.DataFrame([dict.fromkeys(_OUTPUT_SCHEMA) | {"market_id": key[0]}])


def _update_market_state(state: _MarketState, batch: pd.DataFrame) -> _MarketState:
    signals = list(
        batch.loc[batch.kind == "signal", ["at", "seq", "outcome"]].itertuples(
            index=False, name=None
        )
    )
    if state.signal_at is not None:
        signals.append((state.signal_at, state.signal_seq, state.outcome))
    earliest_signal = dict(
        zip(("signal_at", "signal_seq", "outcome"), min(signals, default=()))
    )
    return state._replace(
        rows=state.rows + len(batch),
        last_at=max(state.last_at, int(batch["at"].max())),
        **earliest_signal,
    )


def _find_first_stop_quotes(trades: list[tuple], quotes: np.ndarray) -> np.ndarray:
    """Return the first later quote at or below each trade's stop level, or a NaN-level sentinel if there is none."""
    quotes_asc = quotes[np.lexsort((quotes["seq"], quotes["at"]))]
    quotes_desc = np.append(quotes_asc[::-1], np.array([(0, 0, np.nan)], _QUOTE_DTYPE))
    later_quote_counts = len(quotes) - quotes_asc["at"].searchsorted(
        np.array([at for at, _, _ in trades], np.int64), "right"
    )
    stop_indices = find_previous_at_most(
        quotes_desc["level"],
        later_quote_counts,
        np.array([level for _, level, _ in trades], float),
    )
    return quotes_desc[np.maximum(stop_indices, -1)]
