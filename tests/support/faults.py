"""Fault injection helpers that simulate a node failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallymark.sources import filesystem


@contextmanager
def stopped_before_commit_of(table: str) -> Iterator[None]:
    """Inject a failure after ``table`` is written but before it is committed, and assert that the block raises."""
    original_create_marker = filesystem.create_marker

    def create_marker_or_fail(spark, location):
        if f"/{table}/" in location:
            raise InterruptedError("stopped by the test")
        original_create_marker(spark, location)

    with patch.object(
        filesystem, "create_marker", create_marker_or_fail
    ), pytest.raises(Exception, match="stopped by the test"):
        yield
