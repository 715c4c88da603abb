"""Operators that prepare text corpora for language models.

Each module holds one operator over plain DataFrames and a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
