"""Training-data operators for large text, page and vector tables."""
