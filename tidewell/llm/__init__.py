"""Preparing text corpora and embeddings for training language models.

Every operator takes a DataFrame and returns one; ``queries`` applies them to a
folder of tables with production settings.
"""
