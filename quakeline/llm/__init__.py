"""Operators that prepare text, web archives, vectors and chats for model training.

Each module holds one operator with a general interface, and a thin query over
the tables ``documents``, ``pages``, ``embeddings``, ``labels`` and ``conversations``.
"""
