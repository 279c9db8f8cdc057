"""Pytest marks for parametrizing tests over queries and captures."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = ("small", "odd")
) -> pytest.MarkDecorator:
    cases = [
        pytest.param(query, capture, id=f"{query.__name__}-{capture}")
        for query in queries
        for capture in on
    ]
    return pytest.mark.parametrize(("query", "capture"), cases)
