"""Tests for publishing to a folder topic and for the rows and options passed to Kafka."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tapeline.jobs.publish import (
    FEED_HEADERS,
    PublishResult,
    publish_feed,
    rejected_records_table,
)
from tapeline.schemas import layers
from tapeline.sources.tables import Commit
from tapeline.sources.topics import FolderTopic, KafkaTopic
from tests.support import by_hand
from tests.support.comparing import collect_rows
from tests.support.rows import at, append_rows, make_df, message, make_trade


def test_offsets_continue_across_loads_and_rerun_is_idempotent(spark, folder):
    topic = FolderTopic(folder / "topic", headers=FEED_HEADERS)
    rejected = rejected_records_table(folder / "refused")

    def publish(name: str, records: dict[int, str]) -> PublishResult:
        rows = [
            {"seq": n, "record": text, "sent_at": at("10:00")}
            for n, text in records.items()
        ]
        return publish_feed(
            make_df(spark, rows, layers.FEED), topic, rejected, commit=Commit(name)
        )

    valid_json = json.dumps(make_trade())
    assert publish("first", {2: valid_json, 1: valid_json, 3: "{"}) == PublishResult(
        delivered=2, refused=1
    )
    for _ in range(2):
        assert publish("second", {5: valid_json, 4: "[]"}) == PublishResult(
            delivered=1, refused=1
        )
    offsets = sorted((row.seq, row.offset) for row in topic.read().collect())
    assert offsets == [(1, 0), (2, 1), (5, 2)]
    assert sorted(row.seq for row in rejected.read().collect()) == [3, 4]


def test_end_offsets_are_cached_until_another_writer_adds_files(spark, folder):
    topic = FolderTopic(folder / "topic", partitions=1)
    for _ in range(3):
        topic.publish(
            make_df(spark, [message(b"value", 0)], layers.MESSAGES), ["timestamp"]
        )
    assert not set(topic.end_offsets().inputFiles()) & set(topic.read().inputFiles())
    assert topic.end_offsets().collect() == [(0, 3)]
    append_rows(topic.table, message(b"value", 70))
    assert topic.end_offsets().collect() == [(0, 71)]


def test_kafka_preserves_producer_timestamp_and_falls_back_to_broker_timestamp(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092")
    sent_at = at("10:00:00.000001")
    broker_time = at("23:00")
    packed_df = topic.packed(
        make_df(spark, [message(b"ours", 0, timestamp=sent_at)], layers.MESSAGES)
    )
    broker_df = make_df(
        spark, [message(b"ours", 0), message(b"foreign", 1)], layers.MESSAGES
    )
    received = collect_rows(
        topic.unpacked(broker_df.join(packed_df, ["key", "value"], "left"))
    )
    assert {row["offset"]: row["timestamp"] for row in received} == {
        0: sent_at,
        1: broker_time,
    }


def test_kafka_options(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", options={"minPartitions": "64"})
    assert topic.source_options("latest", 100) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.sink_options()["kafka.acks"] == "all"


def test_headers_round_trip_through_kafka_columns(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", headers=FEED_HEADERS)
    outgoing_df = make_df(spark, [message(b"value", 0)], layers.MESSAGES).withColumn(
        "seq", F.lit(7)
    )
    received_df = topic.packed(outgoing_df).join(
        outgoing_df.drop("seq"), ["key", "value"]
    )
    (row,) = topic.unpacked(received_df).collect()
    assert (row.key, row.value, row.seq) == (b"T1", b"value", 7)


def test_key_ordering_sends_each_key_in_order_from_one_task(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", in_key_order=True)
    outgoing_df = spark.range(60).selectExpr("id % 4 AS key", "-id AS seq")
    sent = (
        topic.lined_up(outgoing_df, ["seq"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for rows in by_hand.group_rows(sent, lambda row: row.key).values():
        assert len({row.task for row in rows}) == 1
        assert [row.seq for row in rows] == sorted(row.seq for row in rows)
