"""Corpus preparation for language-model training: scans, deduplication, filtering, mixing, tokenising."""
