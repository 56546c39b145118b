"""Preparing text for language-model training: filters, duplicates, tokens, packing."""
