"""Structured Streaming jobs with exactly-once semantics. Each stores its checkpoint in its output directory.

By default, a job processes all available data and exits, which suits scheduled runs. With a trigger ``interval``
such as ``"1 minute"``, it runs until stopped.
"""
