"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it. Every operator takes DataFrames
and returns DataFrames; ``jobs`` binds them to table folders.
"""
