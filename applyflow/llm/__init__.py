"""Preparation of text corpora for training language models: quality, duplicates, privacy, tokens."""
