"""Preparing language-model training data: scoring, filtering, de-duplicating, formatting and packing text."""
