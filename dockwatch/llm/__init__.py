"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own settings and a ``*_job(spark,
tables_dir)`` that applies it to the tables of a folder.
"""
