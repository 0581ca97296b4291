"""Preparation of text corpora for training language models.

Operators over a table of documents (an id column and a text column): quality rules, removal of
repeated line chunks and sentence spans, near-duplicate classes, benchmark decontamination,
toxicity scores, licence notices, URL rules, size-balanced shards and packed token sequences.
``jobs`` applies each of them to the tables of a data folder.
"""
