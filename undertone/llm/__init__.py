"""Operators that turn a document corpus into training data for language models.

A documents DataFrame has a text column and an integer ID column, named ``text`` and ``doc_id`` by default.
Both are nullable, and duplicate rows are allowed. Other columns pass through, unless an operator overwrites one
with an output column of the same name. Empty input produces an empty result.
"""
