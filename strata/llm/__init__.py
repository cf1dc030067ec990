"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries`` has
the jobs that apply the operators to the ``documents`` and ``embeddings`` tables.
"""
