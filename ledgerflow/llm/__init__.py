"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and one function
``(spark, folder)`` that applies it to a stored table.  Texts may be null,
empty or very long; what an operator then returns is said in its docstring.
"""
