"""Operators for preparing language-model training data, and the corpus queries built on them."""
