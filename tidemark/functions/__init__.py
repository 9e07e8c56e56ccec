"""Scalar functions composed from Spark built-ins.

Each takes and returns Spark SQL expression strings, so the results can be nested and used in ``selectExpr``,
``where``, ``F.expr`` and validation rules.
"""
