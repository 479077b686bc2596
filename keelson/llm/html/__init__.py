"""Main text extraction for web pages using per-host consensus. The Spark operators are in `extraction`."""
