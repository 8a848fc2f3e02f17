"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrames to a DataFrame; ``jobs`` applies
them to the tables of a folder.  Texts are always read whole.  Operators that
need Python receive Arrow batches, cut so that one task holds a few megabytes
of text at a time, and keep no state outside the batch.
"""
