"""Main text extraction from web pages by labelling DOM leaf blocks with a linear-chain conditional random field."""
