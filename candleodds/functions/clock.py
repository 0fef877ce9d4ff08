"""Time arithmetic for candles. All expressions use epoch time, so they are independent of the session time zone."""

from __future__ import annotations

from candleodds.settings import CANDLE_SECONDS

MICROS = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_start_epoch(timestamp: str, seconds: int = CANDLE_SECONDS) -> str:
    """Truncate ``timestamp`` to the start of its aligned period (one candle by default), in epoch seconds."""
    return f"(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS})"


def time_remaining_from_start(
    timestamp: str, start: str, candle_seconds: int = CANDLE_SECONDS
) -> str:
    """Return the whole seconds remaining in a candle that begins at ``start``, clamped at 0.

    Training passes the timestamp of the market's first tick as ``start``.
    """
    return f"int(greatest(0, floor({candle_seconds} - {seconds_between(start, timestamp)})))"


def time_remaining_in_candle(
    timestamp: str, candle_seconds: int = CANDLE_SECONDS
) -> str:
    """Return the seconds remaining until the next candle boundary, rounded down."""
    return time_remaining_from_start(
        timestamp,
        f"timestamp_seconds({period_start_epoch(timestamp, candle_seconds)})",
        candle_seconds,
    )


def time_remaining_live(timestamp: str, candle_seconds: int = CANDLE_SECONDS) -> str:
    """Return the seconds remaining as used in live scoring: rounded up, from 1 to ``candle_seconds``."""
    return f"int({candle_seconds} - pmod(unix_seconds({timestamp}), {candle_seconds}))"


def market_slug(series: str, candle_ts: str) -> str:
    """Build the market operator's slug for a given series and candle."""
    return f"concat({series}, '-', {candle_ts})"
