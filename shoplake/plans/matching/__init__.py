"""Fuzzy matching of names and categories."""
