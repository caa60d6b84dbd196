"""Structured Streaming jobs.

Each has a `start_*` function that takes any streaming DataFrame and a location, and a `stream_*`
job that runs it to completion over a stored table, like a backfill. All state is stored under the
location, so restarting with the same location resumes where the previous run stopped.
"""
