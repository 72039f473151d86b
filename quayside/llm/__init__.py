"""Operators for preparing language-model training data: filtering,
deduplication, mixing, tokenizing and search over whole corpora."""
