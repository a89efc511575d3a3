"""Fault injection helpers for failing a streaming query at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tallyhall.streaming.runtime import await_queries

_INJECTED_FAILURE_MESSAGE = "crash staged by a test"


@contextmanager
def fails_after(owner: object, method: str) -> Iterator[None]:
    """Patch the method to raise after calling the original implementation."""
    original = getattr(owner, method)

    def call_then_raise(*args):
        original(*args)
        raise OSError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        yield


@contextmanager
def fails_instead(owner: object, method: str) -> Iterator[None]:
    """Patch the method to raise without calling the original implementation."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, lambda *args: None)
        with fails_after(owner, method):
            yield


def wait_for_failure(*queries) -> None:
    """Wait for the queries and assert that they terminate with the injected failure."""
    with pytest.raises(StreamingQueryException, match=_INJECTED_FAILURE_MESSAGE):
        await_queries(*queries)
