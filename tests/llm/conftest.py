"""Shared fixtures for the training-data operator tests."""

from __future__ import annotations

import os

import pytest

from tapeline.llm import parcels, words
from tapeline.llm.bpe import Vocabulary


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch) -> None:
    """Lower size limits so small inputs exercise chunking, sharding and multi-stage shuffles."""
    monkeypatch.setattr(words, "PIECE_BYTES", 20_000)
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 30_000)
    monkeypatch.setattr(parcels, "SHARDS_PER_TASK", 2)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
