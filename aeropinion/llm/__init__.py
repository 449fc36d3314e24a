"""Preparation of large text corpora: deduplication, filtering, tokenising and scoring."""
