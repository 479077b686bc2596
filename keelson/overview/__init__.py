"""Fleet overview: display curves, per-ship summary cards, recommendations and their notification messages."""
