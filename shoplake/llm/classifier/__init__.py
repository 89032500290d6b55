"""An interpretable text classifier built from a small set of weighted rules over text statistics."""
