"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function of DataFrames with its own general
result, and a job function of (spark, folder of tables) that applies it to the
whole ``documents`` or ``pages`` table.
"""
