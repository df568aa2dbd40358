"""Text preprocessing operators for language model training.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls or
duplicates, and additional columns with any name are allowed. Every operator processes texts without
truncation, returns an empty result for empty input, and documents how it handles nulls, ties and
duplicates. Nothing else in the library depends on this package.
"""
