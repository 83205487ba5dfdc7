"""Preparing documents for language-model training: filters, duplicates, mixing, tokens, packing."""
