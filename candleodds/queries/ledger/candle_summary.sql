WITH chosen AS ${closed_trades} SELECT * FROM ${candle_statistics}
