"""As-of join of each trade to the trader version in effect at its event time.

A range join would compare every trade of a hot trader with every version. Instead, trades and
versions are sorted into one timeline, which is partitioned into slices, and each trade is matched
to the latest preceding version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.scaling.bloom import apply_bloom_filter
from tapeline.scaling.scratch import materialize, materialize_with_metrics
from tapeline.scaling.slices import Slices, group_sum, max_before


def with_broker_versions(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``dimension_broker`` from a broker history, plus a ``status``.

    The status is the first that applies of unknown_trader, before_history, no_broker, agrees and
    differs. A zero-length version never matches, as the next one starts at the same timestamp.
    """
    event_micros = F.unix_micros("trade_timestamp")
    trades, time_bounds = materialize_with_metrics(
        trades, [F.min(event_micros), F.max(event_micros)]
    )
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_bounds
    )
    is_unexpired = F.col("is_current") | (F.col("valid_to") > earliest)
    # Always include the first version so that a known trader isn't reported as unknown.
    relevant_history = history.filter(
        (is_unexpired & (F.col("valid_from") <= latest)) | (F.col("version_no") == 1)
    )
    version_starts = apply_bloom_filter(relevant_history, trades, "trader_id").select(
        "trader_id",
        F.col("valid_from").alias("trade_timestamp"),
        F.struct("version_no", F.col("broker").alias("dimension_broker")).alias(
            "opened"
        ),
    )
    # Version rows have a null trade id, so they sort before trades with the same timestamp.
    timeline = trades.unionByName(materialize(version_starts), allowMissingColumns=True)
    matched = Slices.cut(
        timeline, ["trader_id"], ["trade_timestamp", "trade_id"]
    ).accumulate(
        max_before("held", F.col("opened")),
        group_sum("versions", F.col("opened").isNotNull().cast("long")),
    )
    status = (
        F.when(F.col("versions") == 0, "unknown_trader")
        .when(F.isnull("held"), "before_history")
        .when(F.isnull("broker"), "no_broker")
        .when(F.col("broker") == F.col("held.dimension_broker"), "agrees")
        .otherwise("differs")
    )
    return matched.filter(F.isnull("opened")).select(
        *trades.columns, "held.*", status.alias("status")
    )
