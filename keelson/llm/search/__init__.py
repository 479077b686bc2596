"""Ranked lexical search using bit-sliced Bloom signatures. See `index` for the Spark operators."""
