"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a thin job of
``(spark, data_dir)`` that applies it to a stored table.  Nothing else in the
library imports this package.
"""
