"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.
"""
