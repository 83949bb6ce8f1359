"""Corpus preparation for language-model training: cleaning, near-duplicates, mixing, sharding."""
