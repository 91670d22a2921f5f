"""Readers for Parquet tables, relational databases, delimited files and document dumps."""
