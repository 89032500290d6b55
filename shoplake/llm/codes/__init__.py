"""Compress vectors to short codes with product quantisation, using exact integer arithmetic."""
