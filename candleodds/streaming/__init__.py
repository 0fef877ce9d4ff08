"""Structured Streaming jobs that produce the same final tables as their batch counterparts.

Late rows are never dropped. When new rows must be combined with earlier ones, the earlier ones are kept in a
journal on shared storage rather than in executor state. Each micro-batch uses the batch operators to
recompute only the affected markets or candles, and upserts the result.
"""
