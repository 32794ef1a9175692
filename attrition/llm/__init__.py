"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds one
function of ``(spark, data_dir)`` per named job over the corpus tables.
"""
