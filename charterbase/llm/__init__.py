"""Operators that turn raw text and vectors into model training data.

Each module holds one operator with a general DataFrame interface; ``jobs`` applies them to stored tables.
Nothing else in the library imports this subpackage.
"""
