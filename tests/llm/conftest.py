"""Fixtures for the corpus tests."""

import pytest

from tidemark.llm import graph, joins, tally


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the directory containing the 1,000-document sample table."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths on small inputs: multi-hop shuffles, salted joins and partitioned graphs."""
    monkeypatch.setattr(tally, "FAN_OUT_BITS", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 100)
