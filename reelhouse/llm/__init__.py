"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: filters, near-duplicate and
repeated-passage removal, mixing, token counts and packing. ``queries`` runs
each of them over the tables of a folder.
"""
