"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of source tables.  Nothing outside this package imports it.
"""
