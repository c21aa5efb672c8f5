"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, conversations or
vectors. ``jobs`` applies them to the tables of a data folder.
"""
