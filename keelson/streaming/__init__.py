"""Structured Streaming jobs that incrementally update stored tables as files arrive in an input directory.

Each `start_*` function takes a streaming DataFrame and a `Store` and returns the running query. Every write
is committed together with its micro-batch ID, so a restart neither loses nor duplicates data.
"""
