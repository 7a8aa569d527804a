"""Streaming jobs: final results equal batch references; multi-batch input; restart without duplicates."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_columns, assert_same_rows
from stratum.plans import history
from stratum.streaming import audit as SA
from stratum.streaming import versions as SV


@pytest.fixture(scope="module")
def split_events(sf_dir):
    """The event log cut into five files in file order (several micro-batches, duplicates across them)."""
    folder = tempfile.mkdtemp(prefix="stratum-test-events-")
    table = pq.read_table(os.path.join(sf_dir, "event_log.parquet"))
    step = table.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"event_log.part{i}.parquet"))
    return os.path.join(folder, "event_log.part*")


def test_audit_log_ingest(spark, sf_dir, duck, split_events):
    df = SA.audit_log_ingest(spark, sf_dir, files=split_events, files_per_batch=1)
    assert_columns(df, "log_id bigint, event_time timestamp_ntz, event_day date, event_type string, table_name string, "
                       "record_id string, old_amount decimal(18,2), new_amount decimal(18,2), changed_by string, severity int")
    assert_same_rows(df, duck, SA.AUDIT_LOG_INGEST_SQL)
    again = SA.audit_log_ingest(spark, sf_dir, files=split_events, files_per_batch=1)
    assert again.count() == df.count()


def test_stream_event_counts(spark, sf_dir, duck, split_events):
    df = SA.stream_event_counts(spark, sf_dir, files=split_events, files_per_batch=1)
    assert_columns(df, "event_day date, event_type string, event_count bigint, max_severity int")
    assert_same_rows(df, duck, SA.STREAM_EVENT_COUNTS_SQL)
    assert_same_rows(SA.stream_event_counts(spark, sf_dir, files=split_events, files_per_batch=1), duck, SA.STREAM_EVENT_COUNTS_SQL)


def test_stream_event_counts_final(spark, sf_dir, duck, split_events):
    df = SA.stream_event_counts_final(spark, sf_dir, files=split_events, files_per_batch=1)
    assert_columns(df, "event_day date, event_type string, event_count bigint, max_severity int")
    assert_same_rows(df, duck, SA.STREAM_EVENT_COUNTS_FINAL_SQL)
    # A rerun resumes from its checkpoint: nothing new to read, nothing written twice.
    assert_same_rows(SA.stream_event_counts_final(spark, sf_dir, files=split_events, files_per_batch=1), duck, SA.STREAM_EVENT_COUNTS_FINAL_SQL)


def test_stream_change_feed(spark, sf_dir, duck, split_events):
    df = SA.stream_change_feed(spark, sf_dir, files=split_events, files_per_batch=1)
    assert_columns(df, "table_name string, record_id string, last_op string, changes bigint, last_time timestamp_ntz, "
                       "new_values string")
    assert_same_rows(df, duck, SA.STREAM_CHANGE_FEED_SQL)


def test_stream_default_source(spark, sf_dir, duck):
    assert_same_rows(SA.stream_event_counts(spark, sf_dir), duck, SA.STREAM_EVENT_COUNTS_SQL)


def test_stream_txn_versions_equals_batch(spark, sf_dir, duck):
    df = SV.stream_txn_versions(spark, sf_dir)
    assert_columns(df, "txn_id bigint, version_no int, quantity int, amount decimal(18,2), payment_status string, "
                       "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    assert_same_rows(df, duck, history.BUILD_TXN_VERSIONS_SQL)
    assert_same_rows(SV.stream_txn_versions(spark, sf_dir), duck, history.BUILD_TXN_VERSIONS_SQL)


def test_ingest_drops_copies_across_batches_even_without_event_time(spark, sf_dir):
    # Made-up audit events: log_id 1 has no event time, log_id 2 a normal one; both are delivered
    # again in a second file, which the stream reads as a second micro-batch.
    import datetime as dt

    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="stratum-test-copies-")
    schema = pa.schema([("log_id", pa.int64()), ("event_time", pa.timestamp("us")), ("event_type", pa.string()),
                        ("table_name", pa.string()), ("record_id", pa.string()), ("old_values", pa.string()),
                        ("new_values", pa.string()), ("changed_by", pa.string()), ("session_context", pa.string()),
                        ("severity", pa.int32())])
    rows = [(1, None, "LOGIN", "HR.Employees", None, None, None, "u1", None, 1),
            (2, dt.datetime(2024, 3, 1, 10, 0), "UPDATE", "Sales.Transactions", " 7", None, '{"amount": 5}', "u2", None, 2)]
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    for i in range(2):
        pq.write_table(table, os.path.join(folder, f"event_log.part{i}.parquet"))
    df = SA.audit_log_ingest(spark, sf_dir, files=os.path.join(folder, "event_log.part*"), files_per_batch=1)
    got = sorted((r.log_id, r.record_id, r.new_amount) for r in df.collect())
    assert [(g[0], g[1]) for g in got] == [(1, None), (2, "7")]
    assert float(got[1][2]) == 5.0


def test_repeated_batches_replace_their_first_attempt(spark, sf_dir, duck, split_events):
    from stratum.sources.store import store_for
    job = SA.DedupedEventStream(spark, store_for(spark, sf_dir), "repeat_check", split_events, "event_month")
    job.run(files_per_batch=1)
    want = duck.execute("select count(distinct log_id) from event_log").fetchone()[0]
    files = sorted(os.path.join(os.path.dirname(split_events), f) for f in os.listdir(os.path.dirname(split_events)))
    for batch_id in (1, 4):  # as after a stop between a batch's write and its entry in the checkpoint
        again = job.new_events(spark.read.schema(SA.EVENT_SCHEMA).parquet(files[batch_id]), batch_id)
        assert again.count() > 0
        again.unpersist()
    seen = job.events.read()
    assert seen.count() == want and seen.select("log_id").distinct().count() == want


def test_stream_event_counts_emits_each_final_day_once(spark, sf_dir, duck, split_events):
    from stratum.sources.store import store_for
    SA.stream_event_counts(spark, sf_dir, files=split_events, files_per_batch=1)
    store = store_for(spark, sf_dir)
    key = SA.DedupedEventStream(spark, store, "stream_event_counts", split_events).key
    final = store.read_all("event_counts_final", SA.COUNTS_SCHEMA, prefix=key)
    assert final.groupBy("event_day", "event_type").count().filter("count > 1").isEmpty()
    # Emitted days are those ending ten days before the last event, with their complete counts.
    want_sql = SA.STREAM_EVENT_COUNTS_SQL.replace("FROM e GROUP BY 1, 2", "FROM e GROUP BY 1, 2 HAVING CAST(event_time AS DATE) "
                                                  "+ INTERVAL 11 DAY <= (SELECT CAST(max(event_time) AS DATE) FROM e)")
    assert_same_rows(final, duck, want_sql)
