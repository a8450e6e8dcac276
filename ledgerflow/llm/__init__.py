"""Operators for text corpora: cleaning, deduplication, tokenizing and formatting at scale.

Each module is one operator.  Operators take DataFrames and return DataFrames;
functions of (session, folder) at the end of a module run the operator over a
folder of tables.
"""
