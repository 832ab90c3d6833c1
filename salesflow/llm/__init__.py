"""Preparation of language-model training data on Spark.

Every module holds one operator over plain DataFrames; ``queries`` applies the
operators to a folder of tables.  Nothing outside this subpackage imports it.
"""
