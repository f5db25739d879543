"""Corpus preparation for language-model training: filtering, deduplication, tokenizing, packing."""
