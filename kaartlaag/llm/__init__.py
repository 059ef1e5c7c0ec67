"""Preparation of language-model training data: tokens, duplicates, quality, packing, search."""
