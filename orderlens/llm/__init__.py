"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over any table of
documents.  ``jobs`` applies them to a folder of corpus tables.
"""
