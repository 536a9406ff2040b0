"""Fixtures for the corpus tests."""

import pytest

from skyledger.operators.broadcast import MAX_BYTES_SETTING


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins so that every join uses the same strategy as on a large corpus."""
    settings(MAX_BYTES_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
