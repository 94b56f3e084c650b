"""Preparing text corpora for language-model training.

Filters, near-duplicate grouping, source mixing, tokenization, packing and search, each as a
function over DataFrames. ``queries`` applies them to a folder of tables.
"""
