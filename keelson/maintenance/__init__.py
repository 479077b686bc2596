"""Maintenance log processing: ship maintenance events and underwater inspection findings."""
