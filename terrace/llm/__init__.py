"""Operators that prepare text for training language models.

Each module holds one operator over Spark DataFrames and the job that
applies it to the ``documents`` or ``pages`` table of a folder. Nothing
else in the library depends on this package.
"""
