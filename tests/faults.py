"""Fault injection to simulate a node failure or storage outage at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock


@contextmanager
def failing(owner: object, name: str, calls: tuple[int, ...] = (1,)) -> Iterator[None]:
    """Temporarily patch a function or method to raise ``OSError`` on the given calls (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) in calls:
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield
