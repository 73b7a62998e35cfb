"""Preparation of language-model training data: operators over documents and embeddings."""
