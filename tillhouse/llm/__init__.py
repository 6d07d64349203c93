"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. ``plans`` applies each one to a directory of tables. Nothing
else in the library depends on this package.

Shared conventions: null text is treated as an empty string, empty input produces an empty result
with the usual schema, and output columns overwrite input columns of the same name.
Operators that compare documents scan their input several times, so pass a materialized table.
"""
