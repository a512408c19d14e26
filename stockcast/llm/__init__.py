"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames;
:mod:`stockcast.llm.jobs` applies them to the tables of a data folder.
"""
