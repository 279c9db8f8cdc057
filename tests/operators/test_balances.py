"""Test that layer reconciliation detects missing rows and rebalancing removes partition skew."""

from __future__ import annotations

from collections import Counter

import pytest

from tapeline.jobs.rebalance import OLD_POSITION, rebalance
from tapeline.operators.topic_health import reconcile_layers
from tapeline.schemas import layers
from tapeline.sources.topics import FolderTopic
from tests.support.rows import bronze_row, make_df, message


@pytest.mark.parametrize(
    ("in_silver", "is_balanced"), [([0, 2], True), ([0], False), ([1, 2], False)]
)
def test_reconciliation_detects_missing_or_incorrect_silver_rows(
    spark, in_silver, is_balanced
):
    rows = [bronze_row(trade_id) for trade_id in ("A", "A", "B", None, "late")]

    def make_subset_df(indices):
        return make_df(spark, [rows[index] for index in indices], layers.BRONZE)

    layer_dfs = map(make_subset_df, [range(5), range(5), [], in_silver, [3], [4]])
    (result,) = reconcile_layers(*layer_dfs).collect()
    assert (result.duplicate_rows, result.late_rows, result.is_balanced) == (
        1,
        1,
        is_balanced,
    )


def test_rebalance_removes_skew_using_rare_and_null_keys_and_is_idempotent(
    spark, folder
):
    keys = (
        [b"hot"] * 240
        + [b"warm"] * 100
        + [None] * 360
        + [b"%d" % (n // 2) for n in range(300)]
    )
    messages = [message(b"value", offset, key=key) for offset, key in enumerate(keys)]
    target_topic = FolderTopic(folder / "copy", partitions=4, headers=OLD_POSITION)
    for _ in range(2):
        rebalance(make_df(spark, messages, layers.MESSAGES), target_topic)
    partition_counts = Counter(row.partition for row in target_topic.read().collect())
    assert partition_counts.total() == 1000 and max(partition_counts.values()) <= 251
