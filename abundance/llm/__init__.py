"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames and a function of
``(spark, folder)`` that applies it to the tables in a folder.  Nothing else
in the library depends on this subpackage.
"""
