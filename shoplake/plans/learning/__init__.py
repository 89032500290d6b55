"""Model training, evaluation and scoring jobs."""
