"""Corpus preparation for language-model training: filtering, near-duplicates, packing, scoring."""
