"""Operators for preparing language-model training data: search, tokens, near copies, archives, filters and mixing."""
