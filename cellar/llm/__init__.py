"""Preparation of text corpora for language-model training: deduplication, filters, scans, tokens, shards."""
