"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames, and a
``*_at(spark, data_dir)`` function that applies it to a data folder's table.
"""
