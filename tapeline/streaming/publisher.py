"""Streaming job that publishes raw feed records to a topic as they arrive."""

from __future__ import annotations

from tapeline.jobs.publish import publish_feed
from tapeline.operators.messages import Encoder
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic, Topic
from tapeline.streaming.runner import Batch, Runner


def start_publisher(
    runner: Runner,
    feed: Table,
    topic: Topic,
    refused: Table,
    encoder: Encoder | None = None,
) -> None:
    """Publish each new raw feed file, writing records that don't match the schema to ``refused``.

    Retrying a batch after a failure is idempotent for ``refused`` and for a ``FolderTopic``.
    On Kafka, a retry may send duplicate messages, which are removed in Silver.
    """
    if isinstance(topic, FolderTopic):
        topic.table.create()

    def process_batch(batch: Batch) -> None:
        publish_feed(batch.rows, topic, refused, encoder, batch.commit)

    runner.start_batches("publisher", feed.read_stream(spread=True), process_batch)
