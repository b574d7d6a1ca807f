"""Preparation of text for training language models: filters, dedup, search, tokens and packing."""
