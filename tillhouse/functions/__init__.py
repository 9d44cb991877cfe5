"""Scalar functions that build Spark SQL expression strings.

Each takes SQL expressions and returns one for use in ``selectExpr``, ``where`` or ``expr``. A string
needs a single JVM call, whereas a tree of ``Column`` objects needs one per node. That overhead
matters when a wide projection is replanned for every micro-batch. All functions are independent of
the session time zone and ANSI mode, and return null on invalid input instead of failing.
"""
