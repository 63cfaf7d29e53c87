"""Operators for preparing text corpora: formatting, cleaning, deduplication,
classification, tokenisation and mixing.

Every operator takes and returns DataFrames. Nothing else in ``featurefold``
imports this subpackage.
"""
