"""Test streaming jobs with restarts, redelivered batches and out-of-order messages."""

import dataclasses
import datetime
import time
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import make_message, make_messages_df, rows, settings
from viewmart.enrichment.decoding import decode
from viewmart.sources import tables
from viewmart.sources.topic import read_file_stream
from viewmart.streaming import archive, carts, sessions
from viewmart.streaming.replay import replay
from viewmart.streaming.runner import StreamSettings
from viewmart.warehouse.maintenance import compact

DAY = datetime.date(2024, 5, 28)


class StreamHarness:
    """File-backed topic and checkpoint. Each run restarts the query and reads one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.topic = folder / "topic"
        self.checkpoint = folder / "checkpoint"
        self.topic.mkdir(parents=True)

    def send(self, messages):
        make_messages_df(self.spark, messages).coalesce(1).write.parquet(
            str(self.topic), "append"
        )

    def run(self, start_query, *args, messages=(), **options):
        if messages:
            self.send(messages)
        stream = read_file_stream(self.spark, str(self.topic))
        query = start_query(
            stream, StreamSettings(str(self.checkpoint), drain=True, **options), *args
        )
        query.awaitTermination()
        return query

    def forget_commit(self, batch_id):
        """Delete the batch's commit log entry to simulate a crash between write and commit."""
        for path in (self.checkpoint / "commits").glob(f"*{batch_id}*"):
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def make_message_at(offset, day_time, **fields):
    return make_message(
        offset, {"local_time": f"2024-05-{day_time}", "device_id": "d", **fields}
    )


def uses_rocksdb_state_store(query):
    return (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


@pytest.mark.parametrize("flood", ["add_to_cart", "view_product_detail"])
def test_cart_join_spreads_hot_key_across_partitions(spark, flood, no_broadcast):
    event_types = ["add_to_cart", "view_product_detail", *[flood] * 599]
    messages = [
        make_message_at(n, "28 12:40:00", collection=event_type, product_id="p")
        for n, event_type in enumerate(event_types)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs = carts.join_views_to_cart_adds(
            make_messages_df(spark, messages), width=400
        )
        actual = rows(pairs, "view_offset", "cart_offset", spark_partition_id())
    assert len(actual) == len({pair[:2] for pair in actual}) == 600
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 400


def test_cart_add_matches_late_arriving_view(spark, feed, tmp_path):
    def make_event(offset, day_time, collection, product="p"):
        return make_message_at(
            offset, day_time, collection=collection, product_id=product
        )

    path = str(tmp_path / "pairs")
    feed.run(
        carts.start_cart_matching,
        path,
        messages=[make_event(0, "28 12:10:00", "add_to_cart")],
    )
    view_times = ["28 11:39:59", "28 11:40:00", "28 12:10:00", "28 12:10:01"]
    views = [
        make_event(n, day_time, "view_product_detail")
        for n, day_time in enumerate(view_times, 1)
    ]
    unrelated_view = make_event(5, "28 12:00:00", "view_product_detail", "q")
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        query = feed.run(
            carts.start_cart_matching, path, messages=[*views, unrelated_view]
        )
    assert uses_rocksdb_state_store(query)
    feed.forget_commit(1)
    feed.run(carts.start_cart_matching, path)
    pairs = carts.read_pairs(spark, path)
    assert rows(pairs, "view_offset", "seconds_to_cart") == [(2, 1800), (3, 0)]


def test_cart_join_matches_unicode_escaped_collection(spark):
    view = make_message_at(
        0, "28 12:00:00", collection="view_product_detail", product_id="p"
    )
    escaped = view[3].replace(b"view_product_detail", rb"add\u005fto\u005Fcart")
    pairs = carts.join_views_to_cart_adds(
        make_messages_df(spark, [view, make_message(1, escaped)])
    )
    assert rows(pairs, "view_offset", "cart_offset") == [(0, 1)]


def test_watermark_evicts_cart_matching_state(spark, feed, tmp_path):
    def make_event(offset, collection="view_product_detail", product="p"):
        return make_message_at(
            offset, "28 12:40:00", collection=collection, product_id=product
        )

    job = (carts.start_cart_matching, str(tmp_path / "pairs"), "1 hour")
    feed.run(*job, messages=[make_event(0)])
    query = feed.run(
        *job, messages=[make_event(1, "add_to_cart"), make_event(86_400, product="q")]
    )
    assert rows(carts.read_pairs(spark, job[1]), "view_offset", "cart_offset") == [
        (0, 1)
    ]
    # Only the last view remains in state, replicated for each of the two cart salt buckets.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_archive_matches_source_messages(spark, odd_dir, tmp_path):
    messages = tables.messages(spark, odd_dir)
    path = str(tmp_path / "archive")
    replay(
        messages,
        str(tmp_path),
        lambda stream, config: archive.start_archive(stream, config, path),
    )
    assert rows(archive.read_archive(spark, path), *messages.columns) == rows(messages)
