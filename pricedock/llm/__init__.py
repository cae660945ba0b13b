"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack it.

Nothing else in the library depends on this package.
"""
