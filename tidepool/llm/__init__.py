"""Operators that prepare text corpora for training language models.

Each module holds one operator and its query over the tables of a folder.  The package
builds on the rest of the library, and nothing outside it imports it.
"""
