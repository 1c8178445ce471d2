"""Operators that turn a text corpus into training data for language models.

Each module implements one operator. Operators take and return DataFrames and expect ``doc_id`` and ``text``
columns unless documented otherwise. Other columns pass through unchanged, unless they share a name with an
output column, which overwrites them. Nothing else in the library imports this package.
"""
