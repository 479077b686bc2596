"""Operators that prepare text corpora for training language models.

The rest of keelson does not depend on this package. `queries` applies each operator to a data directory.
"""
