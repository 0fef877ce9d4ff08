SELECT * FROM ${export_closed_candles}
