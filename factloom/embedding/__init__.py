"""Embedding models: parameters, scoring, training, evaluation and vector search."""
