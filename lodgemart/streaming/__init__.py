"""Structured Streaming jobs that incrementally update warehouse tables.

A ``stream_*`` job processes all available rows in its source table and then stops. To use another
source, pass a stream with the same schema as ``arriving``. The ``start_*`` functions can also run
indefinitely.
"""
