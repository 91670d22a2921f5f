"""Preparation of cleaned data for training: source mixing, chat windowing and tokenization."""
