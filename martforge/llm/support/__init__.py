"""Shared utilities for the corpus operators: text batches, spans, skew-resistant joins and intermediate tables."""
