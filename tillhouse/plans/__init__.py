"""Predefined reports and dry runs over a lakehouse or a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans
that write or publish data use a fresh ``Workspace``, never production tables. Constants ending in
``_SQL`` hold the equivalent DuckDB query, which the tests use as an independent check.
"""
