"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer

from foldwise.plans.preparation import PASSENGER_CSV_LAYOUT
from foldwise.queries import streams
from foldwise.sources.tables import SCHEMAS, table_path
from foldwise.streaming import jobs, starters
from foldwise.streaming.loading import CsvIngest, read_text_stream, read_parquet_stream
from foldwise.streaming.monitoring import DailyMetrics
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.odd_tables import HEADER


def _crash_before_commit(job: jobs.StreamJob, stream) -> None:
    """Fail after writing a micro-batch but before Spark commits it, forcing a replay on restart."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("stopped")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream)


@pytest.fixture
def load_by_load(spark, odd_folder, tmp_path, monkeypatch):
    """Return a runner that streams a table with a new job per file, crashing the second job."""
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 2)

    def run_and_verify(
        table: str, job_factory, expected_sql: str, *args: str
    ) -> jobs.StreamJob:
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for i, part_file in enumerate(
            sorted(Path(table_path(odd_folder, table)).iterdir())
        ):
            shutil.copy(part_file, landing_dir)
            job, stream = job_factory(
                spark, str(landing_dir), str(tmp_path / "state"), *args
            )
            if i == 1:
                _crash_before_commit(job, stream)
            else:
                job.catch_up(stream)
        expected = run_sql(odd_folder, expected_sql)
        assert_same_rows(
            job.read(spark).toDF(*expected.column_names).toArrow(), expected
        )
        return job

    return run_and_verify


@pytest.mark.parametrize(
    ("table", "starter", "expected_sql"),
    [
        ("model_scores", starters.watch_thresholds, streams.STREAM_THRESHOLD_TABLE_SQL),
        (
            "model_scores",
            starters.watch_daily_metrics,
            streams.STREAM_DAILY_METRICS_SQL,
        ),
        ("regression_points", starters.watch_line, streams.STREAM_LEAST_SQUARES_SQL),
        ("app_customers", starters.watch_providers, streams.STREAM_TARGET_ENCODING_SQL),
        ("app_customers", starters.watch_entries, streams.STREAM_DROP_DUPLICATES_SQL),
    ],
    ids=["thresholds", "daily_metrics", "line", "providers", "entries"],
)
def test_streaming_aggregate_matches_batch_sql(
    load_by_load, table, starter, expected_sql
):
    load_by_load(table, starter, expected_sql)


def test_streaming_mapping_audit_matches_batch_sql(odd_folder, load_by_load):
    expected_sql = streams.STREAM_MAPPING_AUDIT_SQL
    passengers_path = table_path(odd_folder, "passengers")
    load_by_load(
        "passenger_requests",
        starters.watch_unknown_values,
        expected_sql,
        passengers_path,
    )


def test_keeps_latest_request_per_booking(spark, odd_folder, load_by_load, monkeypatch):
    model = SQLTransformer(
        statement="SELECT *, double(length(joined)) AS score FROM __THIS__"
    )
    expected_sql = """
        SELECT DISTINCT ON (booking_id) booking_id, sent_at, request_id, length(joined) AS score
        FROM passenger_requests WHERE booking_id IS NOT NULL
        ORDER BY sent_at DESC, request_id DESC"""
    monkeypatch.setattr(starters, "load_model", lambda spark, output: model)
    job = load_by_load(
        "passenger_requests", starters.watch_bookings, expected_sql, "model"
    )
    null_booking_sql = (
        "SELECT DISTINCT * FROM passenger_requests WHERE booking_id IS NULL"
    )
    assert_same_rows(
        job.set_aside.read(spark).toArrow(), run_sql(odd_folder, null_booking_sql)
    )


def test_snapshot_rewrites_only_changed_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 2)
    table = jobs.KeyedTable(str(tmp_path), "id bigint, batch int", ["id"])
    for batch_id, n_keys in [(0, 20), (1, 2), (2, 1), (3, 1), (3, 1), (4, 0)]:
        updates_df = spark.range(n_keys).selectExpr(
            "id << 30 AS id", f"{batch_id} AS batch"
        )
        table.upsert(updates_df, batch_id)
    assert [batch for _, batch in collect_rows(table.read(spark), "id")] == [
        3,
        1,
        *[0] * 18,
    ]
    initial_buckets, rewritten_buckets = (
        list(tmp_path.glob(f"snapshots/v*{version}-*/bucket_no=*"))
        for version in (0, 1)
    )
    assert len(initial_buckets) > 10 and len(rewritten_buckets) == 1


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state(
    spark, odd_folder, tmp_path
):
    source = table_path(odd_folder, "model_scores")
    scores = read_parquet_stream(
        spark, source, SCHEMAS["model_scores"], bytes_per_batch=1
    )
    actual = DailyMetrics(str(tmp_path)).catch_up(scores).toArrow()
    assert_same_rows(actual, run_sql(odd_folder, streams.STREAM_DAILY_METRICS_SQL))
    offset_log = [
        path.read_text() for path in tmp_path.glob("checkpoint/offsets/[0-9]*")
    ]
    assert len(offset_log) > 1 and all("RocksDB" in entry for entry in offset_log)


def test_files_are_ingested_exactly_once_and_counts_are_readable_while_running(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f"\n{HEADER}\r\n3,Male,C1,Ash,0,9,1\r\nold,,,,,,1\r\n"
    )
    (landing_dir / "b.csv").write_text("Age\n3\n")
    stream = read_text_stream(spark, str(landing_dir), per_batch=1)
    job = CsvIngest(state_dir, PASSENGER_CSV_LAYOUT)
    assert job.read(spark).isEmpty()
    _crash_before_commit(CsvIngest(state_dir, PASSENGER_CSV_LAYOUT), stream)
    query = job.start(stream)
    try:
        query.processAllAvailable()
        assert job.read(spark).count() == 2
    finally:
        query.stop()
    (landing_dir / "c.csv").write_text(f"{HEADER}\n,,,,,,0\n,,,,,,0\n,,,,,,2\n,\n")
    counts_per_file = [
        row[1:] for row in collect_rows(job.catch_up(stream), "file_name")
    ]
    assert counts_per_file == [
        (1, 0, 0, 1, 0, 1),
        (0, 1, 0, 0, 0, 0),
        (2, 0, 1, 0, 1, 0),
    ]
    assert (
        job.rows(spark).count()
        == job.rows(spark).select("line_id").distinct().count()
        == 3
    )
    assert job.quarantine(spark).count() == 4


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    ts_literal = "'2025-03-01 23:30:00'"
    timestamps_df = spark.sql(
        f"SELECT timestamp({ts_literal} || 'Z') AS zoned, to_timestamp_ntz({ts_literal}) AS bare"
    )
    days_df = timestamps_df.select(
        jobs.utc_day(timestamps_df, "zoned"), jobs.utc_day(timestamps_df, "bare")
    )
    assert collect_rows(days_df) == [(date(2025, 3, 1),) * 2]
