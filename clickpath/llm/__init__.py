"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function (or a
column function) with its own parameters; ``queries`` applies them to the
tables of a data folder.  Nothing else in ``clickpath`` imports this package.
"""
