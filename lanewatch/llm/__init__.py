"""Operators that turn a corpus of documents into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Other columns are never
read, so they can have any name. Null text is treated as an empty string. Every operator returns an
empty result for empty input. Each module documents how it handles null and duplicate ids.

Nothing else in the library depends on this package.
"""
