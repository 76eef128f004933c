"""Operators that prepare text corpora for training language models.

Each module holds one operator and a thin job function of (spark, data folder)
that applies it to the ``documents`` or ``pages`` table of that folder.
"""
