"""Operators for preparing language-model training data from a document table.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to the tables of a dataset folder with production settings.
"""
