"""Structured Streaming jobs over the CDC topics.

Each job's logic is a function that takes a message stream, from the broker or an archive, and
returns a ``running.Stream``. Call ``start()`` to run it continuously, or ``drain()`` to process
the available messages and then stop.
"""
