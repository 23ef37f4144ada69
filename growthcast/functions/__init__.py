"""Scalar SQL expression builders.

Most take and return SQL expression strings. Matrices have dozens of columns, and a single
`selectExpr` over strings is planned many times faster than the equivalent tree of `Column` objects.
All expressions are independent of the session time zone and ANSI mode.
"""
