"""Preparation of language-model training data: extraction, filtering, de-duplication, encoding and packing."""
