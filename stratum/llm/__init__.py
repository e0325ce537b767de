"""Operators that turn raw web text into model training data.

Sharding, near-duplicate detection, repeated-text removal, token files,
subword encoding, quality and toxicity scoring, benchmark decontamination, web
archives, text search, vector search and conversation tries.  Nothing outside this package imports it.
"""
