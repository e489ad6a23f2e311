"""Fault injection that fails a job after its rows are written but before they are committed."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from clickpath.sources import files


@contextmanager
def stopping_at_commit(number: int):
    """Fail commit ``number`` (1-based) and assert that the block raises the injected error."""
    commit_counter = count(1)
    original_create_text = files.create_text

    def commit_or_fail(*args):
        if next(commit_counter) == number:
            raise RuntimeError("stopped by the test")
        original_create_text(*args)

    with mock.patch.object(files, "create_text", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
