"""Preparation of text corpora for language models: filters, near-duplicates, search, mixing, tokens and web archives."""
