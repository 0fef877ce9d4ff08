"""SQL expressions for prices, edge and trade P&L."""

from __future__ import annotations

from candleodds.functions.expressions import literal
from candleodds.settings import FEE

SPREAD = "(yes_price + no_price - 1)"
EDGE = "(predicted_prob - yes_price)"

# Win definitions: the traded side matches the outcome, P&L is positive, or the market resolved YES.
WIN_RULES = {
    "side": "coalesce(side = 'YES' AND resolved_yes OR side = 'NO' AND NOT resolved_yes, false)",
    "pnl": "(pnl > 0)",
    "yes": "resolved_yes",
}


def move(price: str, open_price: str) -> str:
    """Return the fractional price change since the open, or null if the open is null or 0."""
    return f"try_divide({price} - {open_price}, {open_price})"


def ema_distance(open_price: str, ema: str) -> str:
    """Return the open minus the EMA, as a fraction of the open."""
    return f"try_divide({open_price} - {ema}, {open_price})"


def direction(change: str) -> str:
    """Classify ``change`` as ``green`` (positive), ``red`` (negative) or ``doji`` (zero)."""
    return f"CASE WHEN {change} > 0 THEN 'green' WHEN {change} < 0 THEN 'red' WHEN {change} = 0 THEN 'doji' END"


def settled_pnl(won: str, price: str, stake: str = "1", fee: float = FEE) -> str:
    """Return the P&L at settlement.

    The fee applies to the gross payout, so a winning trade loses money if its entry price is high enough.
    """
    return f"IF({won}, {stake} * try_divide(1, {price}) * {literal(1 - fee)} - {stake}, -{stake})"


def stopped_pnl(exit_price: str, entry_price: str, stake: str = "1") -> str:
    """Return the P&L of closing a position before settlement. No fee applies."""
    return f"({stake} * try_divide({exit_price}, {entry_price}) - {stake})"


def breakeven_probability(price: str, fee: float = FEE) -> str:
    """Return the win probability at which buying at ``price`` has zero expected P&L."""
    return f"({price} / {literal(1 - fee)})"


def roi(total_pnl: str = "total_pnl", trade_count: str = "trades") -> str:
    """Return the ROI in percent, assuming a unit stake per trade, or null if there are no trades."""
    return f"try_divide(100 * {total_pnl}, {trade_count})"


def round_float_noise(total: str) -> str:
    """Round a floating-point sum so that its sign and ties do not depend on summation order."""
    return f"round({total}, 9)"
