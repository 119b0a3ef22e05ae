"""Scalar helpers that take and return Spark SQL strings, for ``selectExpr``, ``where`` and ``named_columns``."""
