"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents`` and ``pages``. Nothing else in the library imports this
package.
"""
