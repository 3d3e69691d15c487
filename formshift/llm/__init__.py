"""Preparation of text corpora for training language models.

One module per operation, each usable alone on a DataFrame; ``corpus_pipeline``
at the top of the repository chains five of them over a table of documents.
"""
