"""Operators for preparing language-model training data: cleaning, scoring, searching, counting and sharding.

Each module holds one operator with its own interface and, at its end, a job that applies it to the tables
of a folder with production settings.
"""
