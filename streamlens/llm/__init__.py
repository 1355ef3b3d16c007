"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame -> DataFrame function with its own
parameters; ``queries`` applies them to whole tables.
"""
