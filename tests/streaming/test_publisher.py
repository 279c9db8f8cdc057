"""Tests for the streaming publisher. The truncated record is synthetic."""

from __future__ import annotations

import json

from tapeline.jobs.publish import FEED_HEADERS, rejected_records_table
from tapeline.schemas import layers
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming.publisher import start_publisher
from tests.support.crashes import delete_last_commit
from tests.support.rows import at, append_rows, make_trade


def test_each_record_is_published_or_rejected_once_across_restarts(folder, run_once):
    feed = Table(folder / "feed", layers.FEED)
    topic = FolderTopic(folder / "topic", headers=FEED_HEADERS)
    rejected = rejected_records_table(folder / "refused")
    valid_json = json.dumps(make_trade())
    for records in (
        {2: valid_json, 1: valid_json, 3: valid_json[:30]},
        {4: valid_json},
    ):
        rows = [
            {"seq": n, "record": text, "sent_at": at("10:00")}
            for n, text in records.items()
        ]
        run_once(start_publisher, append_rows(feed, *rows), topic, rejected)
        delete_last_commit(folder / "checkpoints/publisher")
    offsets = sorted((row.seq, row.offset) for row in topic.read().collect())
    assert offsets == [(1, 0), (2, 1), (4, 2)]
    assert [row.seq for row in rejected.read().collect()] == [3]
