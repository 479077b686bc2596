"""Near-duplicate removal using MinHash and a multi-index Hamming join. The Spark operators are in `groups`."""
