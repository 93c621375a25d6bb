"""Preparation of text corpora for training language models.

Operators take DataFrames and parameters and return DataFrames; ``jobs`` applies each of
them to a folder of tables. Nothing else in the library imports this package.

Common rules, unless an operator's docstring says otherwise: a null text counts as an
empty text, a null ``doc_id`` is a value like any other, extra columns are carried or
ignored whatever their names, and an empty table gives an empty result.
"""
