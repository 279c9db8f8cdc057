"""Queries must handle empty input without failing or producing spurious rows."""

from __future__ import annotations

from tapeline.plans import monitoring
from tapeline.plans.catalog import QUERIES
from tests.support.marks import parametrize_queries


@parametrize_queries(
    *(q for q in QUERIES.values() if q is not monitoring.watermark_what_if),
    on=["empty"],
)
def test_empty_input_returns_no_rows(result):
    assert result == []


@parametrize_queries(monitoring.watermark_what_if, on=["empty"])
def test_empty_input_still_reports_each_watermark_delay(result):
    counts = [
        (row["valid_rows"], row["late_rows"], row["late_share"]) for row in result
    ]
    assert counts == [(0, 0, None)] * 7
