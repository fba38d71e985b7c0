"""Tokenization and word statistics for review text."""
