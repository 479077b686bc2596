"""Token ids stored as checksummed binary records with an offset index. See `record_set` for the Spark operators."""
