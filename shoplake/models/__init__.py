"""Models for price prediction, category classification, sales forecasting and text embedding."""
