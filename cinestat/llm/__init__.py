"""Operators for preparing text corpora: tokens, language, toxicity, secrets,
near duplicates, shards and packed training sequences.

Each module holds one operator (or one helper several of them share); the
runnable queries over the corpus tables are in ``queries``.
"""
