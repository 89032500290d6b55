"""Vector search, clustering and embedding generation."""
