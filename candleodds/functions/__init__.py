"""Builders for row-level SQL expressions.

Each function takes and returns Spark SQL expression strings, which can be nested in f-strings and passed
directly to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. This takes one JVM call per
expression rather than one per operator, which keeps plan construction fast for wide plans and
micro-batches.
"""
