"""Operators that turn raw documents, pages and embeddings into training data for language models.

Each operator reads only the columns listed in its docstring, so extra input columns never collide
with its internal ones. Invalid UTF-8 bytes are decoded as U+FFFD. The rest of the library does not
depend on this package.
"""
