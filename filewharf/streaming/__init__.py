"""Structured Streaming jobs.

Each module provides a function that filters and projects an input stream, a ``*_writer`` that takes
the result and returns a writer ready for a trigger and ``start()``, and a ``stream_*`` job that
replays the stored input tables through both and returns the written output.
"""
