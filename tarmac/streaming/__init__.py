"""Structured Streaming jobs that keep stored tables current.

Every ``start_`` function takes a source and an output folder, keeps its checkpoint in that folder,
and returns the running query. Started again on the same folder, it resumes where it stopped
without losing or doubling anything. By default it works off what has arrived and ends; given a
``trigger_interval`` such as ``"1 minute"`` it keeps running.

No job sets a watermark, because flights are reported a month late and must still count. State that
grows with the data therefore lives in tables laid out by day, of which a batch reads only the days
that it touches, rather than in a state store that could never forget.
"""
