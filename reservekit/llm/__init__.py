"""Preparing text corpora: deduplication, quality, cleaning and mixing of documents."""
