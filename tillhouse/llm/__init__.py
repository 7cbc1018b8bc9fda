"""Text preprocessing for language models: filtering, deduplication, mixing and tokenization.

The operators take DataFrames of documents (``doc_id``, ``text``) or vectors. ``jobs`` applies each
to a directory of tables. Nothing else in the library depends on this subpackage.
"""
