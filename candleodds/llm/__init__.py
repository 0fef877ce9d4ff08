"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this package.
"""
