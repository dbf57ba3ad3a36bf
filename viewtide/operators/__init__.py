"""Reusable DataFrame transformations. None of them processes an unbounded group in a single task."""
