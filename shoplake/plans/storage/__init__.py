"""Backups, physical layout, keys, and relational database import and export."""
