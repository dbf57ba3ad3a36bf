"""Prepare a text corpus for training language models: scan, score, deduplicate, decontaminate and pack it.

Each operator is a DataFrame transformation in its own module, and ``jobs`` applies them to the
tables in a directory. Nothing else in the library depends on this package.
"""
