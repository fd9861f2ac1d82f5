"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a dataset folder.
"""
