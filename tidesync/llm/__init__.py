"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and
``queries`` applies them to the stored tables with production parameters.
Nothing outside this package imports it.
"""
