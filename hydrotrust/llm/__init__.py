"""Operators for preparing language-model training data with Spark.

Each module holds one operator on DataFrames of documents, web pages or
vectors; ``queries`` applies them to the tables of a folder.
"""
