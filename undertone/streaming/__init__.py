"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame, an output location and a ``Schedule``, and returns
the running query without blocking. A job restarted from the same checkpoint resumes where it stopped.
"""
