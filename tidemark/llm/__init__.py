"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to the stored tables.  Nothing outside this
subpackage imports it.
"""
