"""Reports on ticks, bars and ledgers. Each report takes DataFrames and returns a DataFrame."""
