"""Operators that turn a corpus into training data: filtering, deduplication, tokenization, packing and sharding.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite any with the same name and preserve the rest. Nothing else in the library depends on this package.
"""
