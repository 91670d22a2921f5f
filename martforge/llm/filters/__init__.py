"""Language, quality and toxicity filters for documents, using models trained on the corpus itself."""
