"""Streaming results match batch results regardless of batching, order, duplicates or restarts."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import load_audited_rows
from tests.comparison import assert_matches_sql
from tests.helpers import (
    RUN_TIME,
    collect_row_counts,
    make_message,
    collect_rows,
    settings,
    table,
)
from tests.odd_tables import make_arrow_table
from tiergate.definitions import load_sql_definition, load_sql_definitions
from tiergate.operators.audit import PROCESSED_AT, REASON
from tiergate.plans import upsert
from tiergate.sources.publication import Snapshot, Transaction, open_publication
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.tables import read_table
from tiergate.sources.tiers import read_tiers
from tiergate.streaming import completion, health, queries, runner
from tiergate.streaming.gate import merge_messages, route_messages
from tiergate.streaming.runner import Sink

STATEMENTS = load_sql_definitions("tiergate.streaming")


class StreamingInputDir:
    """A streaming source directory whose tables are appended to one file at a time."""

    def __init__(self, base_dir):
        self.folder = base_dir / "inbox"
        self.feed = str(self.folder / "sales_feed.parquet")

    def deliver(self, arrow_table, table_name="sales_feed"):
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(arrow_table, table_dir / "_incoming")
        if file_index:
            # Copied files often keep an old modification time.
            os.utime(table_dir / "_incoming", (0, 0))
        (table_dir / "_incoming").rename(table_dir / f"{file_index}.parquet")

    def send(self, *messages):
        self.deliver(make_arrow_table("sales_feed", list(messages)))

    def deliver_third(self, data_dir, chunk_index):
        for table_name in ("sales_feed", "sales_corrections", "load_batches"):
            arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
            shuffled_indices = random.Random(table_name).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            self.deliver(arrow_table.take(shuffled_indices[chunk_index::3]), table_name)


@pytest.fixture
def inbox(tmp_path):
    return StreamingInputDir(tmp_path)


@pytest.mark.parametrize("name", STATEMENTS)
def test_stream_matches_sql_with_out_of_order_input_and_restarts(
    spark, odd_dir, tmp_path, as_if_large, side_by_side, name
):
    def check_query(name):
        inbox = StreamingInputDir(tmp_path / name)
        for chunk_index in range(3):
            inbox.deliver_third(odd_dir, chunk_index)
            result = getattr(queries, name)(
                spark, str(inbox.folder), str(tmp_path / name / "out")
            )
            assert_matches_sql(result, STATEMENTS[name], str(inbox.folder))

    side_by_side(check_query)


def test_messages_are_stored_exactly_once_after_checkpoint_loss(
    spark, odd_dir, inbox, destination, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PART", 2)
    for chunk_index, checkpoint_name in enumerate(["first", "first", "second"]):
        inbox.deliver_third(odd_dir, chunk_index)
        sink = Sink(destination, f"{destination}/{checkpoint_name}")
        route_messages(spark, inbox.feed, sink).awaitTermination()
    stored = read_tiers(spark, destination).audited()
    assert collect_row_counts(
        stored, "message_id", *SALE_FIELDS, REASON, PROCESSED_AT
    ) == Counter(
        {
            (row["message_id"], *row["sale"], row["reason"], row["received_at"])
            for row in load_audited_rows(odd_dir, "sales_feed")
        }
    )


def test_streaming_upsert_matches_batch_upsert(spark, odd_dir, inbox, destination):
    upsert.publish_for_upsert(read_table(spark, odd_dir, "raw_sales"), destination)
    sink = Sink(destination, f"{destination}/progress")
    for chunk_indices in ([0], [1, 2]):
        for chunk_index in chunk_indices:
            inbox.deliver_third(odd_dir, chunk_index)
        merge_messages(spark, inbox.feed, sink).awaitTermination()
    merged = upsert.current_sales(spark, destination).select(
        *SALE_FIELDS, REASON, "message_id"
    )
    assert_matches_sql(
        merged, load_sql_definition("tiergate.plans", "feed_upsert"), odd_dir
    )


@pytest.mark.parametrize("name", ["stream_health_dashboard", "stream_status_alerts"])
@pytest.mark.parametrize(
    "commits", [False, True], ids=["before commit", "after commit"]
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, inbox, destination, monkeypatch, name, commits
):
    original_commit = Transaction.commit

    def simulate_crash(transaction):
        if commits:
            original_commit(transaction)
        raise InterruptedError("power cut")

    query = getattr(queries, name)
    data_dir = str(inbox.folder)
    inbox.send(make_message(1, RUN_TIME), make_message(2, RUN_TIME, quantity=0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", simulate_crash)
        query(spark, data_dir, destination)
    assert_matches_sql(query(spark, data_dir, destination), STATEMENTS[name], data_dir)


def test_running_query_picks_up_new_files(spark, inbox, destination):
    inbox.send(
        make_message(1, RUN_TIME), make_message(2, RUN_TIME, transaction_date=None)
    )
    sink = Sink(destination, f"{destination}/progress", interval="100 milliseconds")
    query = health.track_health_windows(spark, inbox.feed, sink)
    try:
        query.processAllAvailable()
        late_message = make_message(3, RUN_TIME + timedelta(days=8))
        inbox.send(
            make_message(1, RUN_TIME),
            late_message,
            late_message,
            make_message(4, RUN_TIME, quantity=0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    snapshot = open_publication(spark, destination)
    assert collect_row_counts(
        snapshot.read(health.EXCLUDED_MESSAGES), "message_id"
    ) == {(2,): 1, (3,): 1}
    assert collect_row_counts(
        snapshot.read(health.HEALTH_WINDOWS), "total_rows", "clean_rows"
    ) == {(2, 1): 4}


def test_late_message_merges_rejection_bursts_across_month_boundary(
    spark, inbox, destination
):
    def make_timestamp(minute):
        return datetime(2026, 2, 1) + timedelta(minutes=minute)

    def send_and_collect_bursts(*minutes):
        inbox.send(
            *(
                make_message(minute, make_timestamp(minute), quantity=-1)
                for minute in minutes
            )
        )
        return collect_rows(
            queries.stream_reject_bursts(spark, str(inbox.folder), destination)
        )

    assert send_and_collect_bursts(-2, -1, 1, 2) == []
    assert send_and_collect_bursts(0) == [
        ("web", make_timestamp(-2), make_timestamp(2), 5, 50)
    ]


def test_source_totals_limit_state_partitions_on_large_cluster(
    spark, inbox, destination
):
    inbox.send(make_message(1, RUN_TIME))
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        queries.stream_health_dashboard(spark, str(inbox.folder), destination)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert sum(map(str.isdigit, os.listdir(f"{destination}/progress/state/0"))) == 4


def test_micro_batch_reads_and_rewrites_only_affected_partitions(
    spark, inbox, tmp_path, monkeypatch
):
    def ingest_messages(*batch_ids):
        messages = (
            (next(message_ids), batch_id, *make_message(0, RUN_TIME)[2:])
            for batch_id in batch_ids
        )
        inbox.send(*messages)
        completion.track_batch_completion(
            spark, inbox.feed, batches, sink
        ).awaitTermination()
        return open_publication(spark, sink.destination)

    def spy_read(snapshot, name, parts=None):
        read_calls.append((name, parts and list(parts)))
        return original_read(snapshot, name, parts)

    message_ids = count()
    sink = Sink(str(tmp_path / "batches"), str(tmp_path / "progress"))
    batches = table(
        spark, "load_batches", [(n, "web", RUN_TIME, 20, None) for n in range(10_000)]
    )
    before = ingest_messages(*range(0, 10_000, 100))
    read_calls, original_read = [], Snapshot.read
    monkeypatch.setattr(Snapshot, "read", spy_read)
    after = ingest_messages(*[9_900] * 19)

    assert {
        tuple(partitions) for name, partitions in read_calls if name == "arrivals"
    } == {("9",)}
    for name, metadata in after.tables.items():
        changed_partitions = [
            partition
            for partition in metadata.parts
            if metadata.parts[partition] != before.tables[name].parts[partition]
        ]
        assert (len(metadata.parts), changed_partitions) == (10, ["9"])
    completed_batches = after.read(completion.COMPLETION).filter("delivery = 'on_time'")
    assert collect_rows(completed_batches, "batch_id", "received_rows") == [(9_900, 20)]
