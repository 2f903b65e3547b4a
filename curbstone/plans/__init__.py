"""Trip and zone jobs, grouped by subject area.

In each package, ``queries`` contains the entry points that run on a directory of input tables,
and ``sql`` contains the equivalent DuckDB queries that the tests use as a reference.
"""
