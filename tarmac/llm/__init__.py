"""Operators that prepare text corpora for language-model training.

Every operator is a function of DataFrames; the module's query function reads
the tables it is meant for and returns one row per document or vector.
"""
