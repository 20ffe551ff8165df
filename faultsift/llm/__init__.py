"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``corpus_jobs`` applies them
to the corpus tables. Nothing outside this subpackage imports it.
"""
