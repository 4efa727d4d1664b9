"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this subpackage. Operators take and return DataFrames, and
``queries`` applies each of them to a directory of tables.
"""
