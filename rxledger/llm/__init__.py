"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to whole tables. Nothing outside this package imports it.
"""
