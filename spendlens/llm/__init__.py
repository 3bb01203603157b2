"""Operators for preparing language-model training data: duplicate removal, quality scoring,
token counting and encoding, web archives, and mixing sources.

Nothing else in the library imports this package.
"""
