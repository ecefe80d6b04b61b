"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over plain DataFrames; ``queries`` applies them to
the tables ``documents``, ``embeddings``, ``labels`` and ``pages`` of a folder.
"""
