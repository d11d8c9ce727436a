"""Helpers for injecting job failures and checking which data files a job wrote."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    owner, name: str, call: int = 1, first: Callable | None = None
) -> Iterator[None]:
    """Inject a failure on the given call to ``owner.name`` and assert that the block raises it.

    If provided, ``first`` is invoked with that call's arguments just before the failure.
    """
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if first:
            first(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def list_data_files(table_path: str | Path, partition: str = "") -> set[Path]:
    """Return the data files in a table or partition. Rewritten files get new names."""
    return set(Path(table_path, partition).rglob("part-*.parquet"))
