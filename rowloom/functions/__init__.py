"""Builders for Spark SQL expression strings used in ``selectExpr``, ``where`` and ``expr``."""
