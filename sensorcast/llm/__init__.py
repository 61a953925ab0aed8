"""Operators that prepare text corpora, embeddings and crawled pages for training language models."""
