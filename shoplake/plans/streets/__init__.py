"""Routing and validation jobs for the street graph."""
