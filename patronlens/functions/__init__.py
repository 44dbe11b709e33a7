"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
or ``functions.expr``. They use only built-in functions, so they benefit from Spark code generation.
"""
