"""Fuzzy text matching based on trigram similarity."""
