"""Operators that prepare text and vectors for language-model training.

Nothing else in the library imports this subpackage. Every operator takes a DataFrame with
the columns it names, ignores further columns, and states in its docstring what it does with
nulls, empty texts and repeated rows.
"""
