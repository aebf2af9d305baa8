"""Preparing text corpora for language models: cleaning, deduplication, tokenising, sharding."""
