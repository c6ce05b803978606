"""Operators that prepare text collections and embeddings for training."""
