"""Fault injection to simulate a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pkgutil import resolve_name

import pytest


class InjectedFailure(Exception):
    def __str__(self) -> str:
        return "stopped by the test"


@contextmanager
def stop_after(target: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure once ``target`` (a dotted path) has returned ``calls`` times, and assert the block raises."""
    original = resolve_name(target)
    call_counter = count(1)

    def call_and_maybe_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise InjectedFailure
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(InjectedFailure())
    ):
        patch.setattr(target, call_and_maybe_fail)
        yield
