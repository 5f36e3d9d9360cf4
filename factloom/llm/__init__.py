"""Text preprocessing for language models: filtering, deduplication, formatting, tokenization and storage.

Nothing else in the library depends on this subpackage.
"""
