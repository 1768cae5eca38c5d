"""SQL expression builders and numeric helpers.

The builders take and return SQL strings, for use in ``selectExpr``, ``where`` and ``expr``.
"""
