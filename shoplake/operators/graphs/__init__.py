"""Distributed shortest paths, connected components and distances for graphs too large for one machine."""
