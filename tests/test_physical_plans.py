"""Physical plan checks that guard against performance regressions on large, skewed tables."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tapeline.functions.times import is_on_dates
from tapeline.operators import arrivals, matching, metrics, reports
from tapeline.operators.rules import Rules, flatten
from tapeline.plans import monitoring, publishing, traders
from tapeline.sources.capture import Capture


@pytest.fixture
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture
def capture(spark, data_dir) -> Capture:
    return Capture(spark, data_dir)


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical operator names, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(capture):
    gold_df = metrics.trader_windows(capture.silver.read())
    read_schema = (
        "struct<trader_id:string,price:double,quantity:int,trade_timestamp:timestamp>"
    )
    assert f"ReadSchema: {read_schema}" in get_physical_plan(gold_df)
    operators = [
        op
        for op in get_plan_operators(gold_df)
        if op.endswith(("Aggregate", "Exchange"))
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_deduplication_and_ranking_apply_window_group_limit_before_shuffle(capture):
    first_arrivals_df = arrivals.get_first_arrivals(
        Rules().valid(flatten(capture.bronze.read()))
    )
    for df in (first_arrivals_df, reports.rank_top_traders(capture.silver.read())):
        assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(df))


def test_event_times_and_records_are_parsed_once(spark, capture, data_dir):
    assert (
        get_physical_plan(Rules().valid(flatten(capture.bronze.read()))).count(
            "try_cast(CASE"
        )
        == 1
    )
    assert (
        get_physical_plan(publishing.contract_gate(spark, data_dir)).count("parseJson")
        == 1
    )


def test_filters_are_pushed_down_and_nested_columns_are_pruned(
    spark, capture, data_dir
):
    assert "EqualTo(topic,trades)" in get_physical_plan(capture.topic.read())
    hot_keys_plan = get_physical_plan(monitoring.hot_trader_keys(spark, data_dir))
    assert "ReadSchema: struct<data:struct<trader_id:string>>" in hot_keys_plan


def test_date_filter_is_pushed_down_as_range(capture):
    filtered_df = capture.silver.read().filter(
        is_on_dates("trade_timestamp", ["2024-03-05"])
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(trade_timestamp",
        get_physical_plan(filtered_df),
    )


@pytest.mark.parametrize(
    "id_bytes", [arrivals.BROADCAST_ID_BYTES, 0], ids=["few ids", "many ids"]
)
def test_prefilter_with_wide_id_range_does_not_shuffle_stored_ids(
    spark, capture, monkeypatch, id_bytes
):
    monkeypatch.setattr(arrivals, "BROADCAST_ID_BYTES", id_bytes)
    stored_df = capture.silver.read().select("trade_id")
    incoming_ids = ["", "~", *(row.trade_id for row in stored_df.take(5))]
    filtered_df = arrivals.prefilter_by_trade_ids(
        stored_df, spark.createDataFrame(zip(incoming_ids), stored_df.schema)
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(trade_id", get_physical_plan(filtered_df)
    )
    assert "hashpartitioning(trade_id" not in get_physical_plan(filtered_df)
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)
    assert sorted(row.trade_id for row in filtered_df.collect()) == sorted(
        incoming_ids[2:]
    )


def test_merging_into_silver_shuffles_once(capture):
    incoming_df = Rules().valid(flatten(capture.bronze.read()))
    for merge in (arrivals.amendments, arrivals.unknown_first_arrivals):
        operators = get_plan_operators(merge(incoming_df, capture.silver.read()))
        assert operators.count("Exchange") == 1
        assert "WindowGroupLimit Exchange" in " ".join(operators)


def test_matching_uses_time_bucket_as_join_key(capture):
    plan = get_physical_plan(matching.find_matched_pairs(capture.silver.read()))
    assert re.search(r"Left keys.*slot#", plan)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_fifo_window_is_partitioned_by_slice_within_trader(spark, data_dir):
    plan = get_physical_plan(traders.fifo_realized_profit(spark, data_dir))
    window_spec_pattern = (
        r"windowspecdefinition\(trader_id#\d+, symbol#\d+, _slice#\d+, _edge#\d+"
    )
    assert re.search(window_spec_pattern, plan)
    assert re.search(r"direct_shuffle_partition_id\(_slice#\d+\)", plan)
