"""SentencePiece encoding and decoding. See `coding` for the Spark operators."""
