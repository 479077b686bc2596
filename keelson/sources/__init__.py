"""Data sources and sinks: schemas, readers, file layouts and the output store."""
