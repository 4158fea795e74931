"""Operators that turn a document corpus into training data.

Every operator takes and returns DataFrames. ``queries`` applies them to the
tables of one folder. Nothing outside this subpackage imports it.
"""
