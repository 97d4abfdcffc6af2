"""Operators that prepare text, web pages and embeddings as training data for language models."""
