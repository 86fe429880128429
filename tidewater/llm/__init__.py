"""Operators and queries that prepare text for training language models.

Each module holds one operator with its general interface and the query that applies it to the
tables. Nothing else in the library imports this subpackage.
"""
