"""Nearest-neighbour search and clustering of embeddings. Spark partitions vectors; tasks multiply them with NumPy."""
