"""Operators that turn a table of raw documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text`` column. Per-document operators are column
functions, while operators that compare documents take and return DataFrames.

Operators process full texts of any length, so task memory scales with the longest text in the task. Empty input
produces empty output. Extra columns may have any name: they are passed through or dropped, and are overwritten
only by an output column of the same name. Nothing else in the library imports this package.
"""
