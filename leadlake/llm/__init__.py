"""Operators for preparing language-model training data: cleaning, mixing, tokenising and search."""
