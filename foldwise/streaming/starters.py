"""Factory functions that set up each streaming job on a directory of incoming files.

Each takes a ``source`` directory and an ``output`` directory for the job's checkpoint and tables,
and returns the job and its input stream. Run it with ``job.start(stream)`` or
``job.catch_up(stream)``.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.values import is_binary_label
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.plans.preparation import PASSENGER_CODES, PASSENGER_CSV_LAYOUT
from foldwise.plans.scoring import load_model
from foldwise.sources.tables import SCHEMAS
from foldwise.streaming.jobs import StreamJob
from foldwise.streaming.learning import StreamingTargetEncoding, StreamingLeastSquares
from foldwise.streaming.loading import (
    CsvIngest,
    EntryDeduplicator,
    read_text_stream,
    read_parquet_stream,
)
from foldwise.streaming.monitoring import (
    DailyMetrics,
    ThresholdMonitor,
    UnknownValueMonitor,
)
from foldwise.streaming.scoring import BookingScorer

JobAndStream = tuple[StreamJob, DataFrame]


def watch_files(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Ingest each incoming passenger CSV file exactly once."""
    return CsvIngest(output, PASSENGER_CSV_LAYOUT), read_text_stream(spark, source)


def watch_bookings(
    spark: SparkSession, source: str, output: str, model: str
) -> JobAndStream:
    """Score incoming requests with a published model, keeping each booking's latest prediction."""
    requests_df = read_parquet_stream(spark, source, SCHEMAS["passenger_requests"])
    return BookingScorer(output, load_model(spark, model)), requests_df


def watch_unknown_values(
    spark: SparkSession, source: str, output: str, passengers: str
) -> JobAndStream:
    """Count request values not found in the category mappings or the labelled passengers' ports."""
    ports_df = (
        spark.read.parquet(passengers)
        .filter(is_binary_label("survived"))
        .select("joined")
        .dropna()
    )
    job = UnknownValueMonitor(output, {**PASSENGER_CODES, "joined": ports_df})
    return job, read_parquet_stream(spark, source, SCHEMAS["passenger_requests"])


def watch_thresholds(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Update each model's per-threshold metrics from incoming scores."""
    return ThresholdMonitor(output), read_parquet_stream(
        spark, source, SCHEMAS["model_scores"]
    )


def watch_daily_metrics(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Track each model's daily accuracy, F1 and log loss from incoming scores."""
    return DailyMetrics(output), read_parquet_stream(
        spark, source, SCHEMAS["model_scores"]
    )


def watch_entries(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Upsert incoming customer entries into a deduplicated table."""
    entries_df = read_parquet_stream(spark, source, SCHEMAS["app_customers"]).drop(
        "customer_id"
    )
    return EntryDeduplicator(output, entries_df.schema.toDDL(), "entry_id"), entries_df


def watch_providers(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Update the target encoding of ISPs from incoming customer entries."""
    job = StreamingTargetEncoding(output, TargetEncoder("isp", "rating"))
    return job, read_parquet_stream(spark, source, SCHEMAS["app_customers"])


def watch_line(spark: SparkSession, source: str, output: str) -> JobAndStream:
    """Update the least-squares fit and its MSE from incoming points."""
    return StreamingLeastSquares(output, "x", "y"), read_parquet_stream(
        spark, source, SCHEMAS["regression_points"]
    )
