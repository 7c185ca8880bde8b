"""Preparation of text corpora for training language models.

Each module is one operator over DataFrames: toxicity scores, sequence
packing, near-duplicate detection, host reputation, quality rules, token
shards, line removal, secret scans, web archives and benchmark
decontamination.  ``queries`` applies them to a folder of tables.
"""
