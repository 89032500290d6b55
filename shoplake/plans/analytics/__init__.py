"""Sales analytics by time, category, customer and purchase."""
