"""Database initialization and feed ingestion jobs."""
