"""Expressions composed of Spark's built-in functions. None of them depends on the session time zone.

`conversions` and `json_text` take and return SQL strings for use with `selectExpr` or `F.expr`. Their
expressions are large, and building them as `Column` objects would cost several JVM calls per node.
"""
