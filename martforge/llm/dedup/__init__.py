"""Corpus deduplication: detect similar embeddings, near-duplicate documents and exact duplicate passages."""
