"""Naive single-machine reference implementations of the jobs, sharing no code with the library.

Each job function takes a ``DataFolder`` and returns the expected rows as tuples.
"""
