"""Exploratory data analysis: summary statistics and chart data."""
