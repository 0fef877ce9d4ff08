-- The trades with a P&L.
SELECT * FROM ${conform_ledger} WHERE pnl IS NOT NULL
