"""Base classes for resumable streaming jobs, and upsert support for Parquet tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from foldwise.functions.values import column
from foldwise.session import (
    ROCKSDB_STATE_CONFIG,
    create_local_dataframe,
    session_settings,
)
from foldwise.sources import files
from foldwise.sources.published import publishing, read_current_version, list_versions

BATCHES_PER_SNAPSHOT = 16
N_BUCKETS = 64
ID_RUN_BITS = 20
MANIFEST = "_buckets.json"


def utc_day(df: DataFrame, col_name: str) -> Column:
    """Return a timestamp's UTC date in any session time zone. Naive timestamps are assumed UTC."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(column(col_name)) / 86_400).cast("int")
        )
    return column(col_name).cast("date")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: a bucketed snapshot plus later change batches.

    Upserts are idempotent, so they are safe to retry after a crash, and their cost scales with the
    batch size. For each key, the row with the highest ``newest`` values is kept, with ties going to
    the later batch. Compaction rewrites only the changed buckets, and the new snapshot's manifest
    references the unchanged ones.
    """

    folder: str
    schema: str
    keys: Sequence[str]
    newest: Sequence[str] = ()

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        spark, (period, offset) = changes_df.sparkSession, divmod(
            batch_id, BATCHES_PER_SNAPSHOT
        )
        with publishing(
            spark, f"{self.folder}/changes/{period}", batch_id
        ) as version_dir:
            changes_df.withColumn(
                "_batch", F.lit(batch_id).cast("bigint")
            ).write.parquet(version_dir)
        if offset == BATCHES_PER_SNAPSHOT - 1:
            self._compact(spark, period)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
        bucket_paths, change_paths = self._parts(spark)
        rows = self._rows(spark, [*bucket_paths.values(), *change_paths])
        needs_dedup = bool(bucket_paths) + len(change_paths) > 1
        return (self._winners(rows) if needs_dedup else rows).drop("_batch")

    def _parts(self, spark: SparkSession) -> tuple[dict[int, str], list[str]]:
        """Return the paths of snapshot buckets and later changes, without listing older ones."""
        bucket_paths, period, change_paths = {}, -1, []
        for period, snapshot_dir in read_current_version(
            spark, self._snapshots
        ).items():
            manifest = json.loads(files.read_bytes(spark, f"{snapshot_dir}/{MANIFEST}"))
            bucket_paths = {
                bucket: f"{self._snapshots}/{path}" for bucket, path in manifest
            }
        while versions := list_versions(spark, f"{self.folder}/changes/{period + 1}"):
            period = period + 1
            change_paths = [*change_paths, *versions.values()]
        return bucket_paths, change_paths

    def _compact(self, spark: SparkSession, period: int) -> None:
        bucket_paths, change_paths = self._parts(spark)
        changes_df = self._rows(spark, change_paths)
        changed_buckets = [
            b
            for (b,) in changes_df.select(self._bucket(changes_df)).distinct().collect()
        ]
        rows = self._rows(
            spark,
            [
                *(bucket_paths[b] for b in changed_buckets if b in bucket_paths),
                *change_paths,
            ],
        )
        merged_df = self._winners(rows).withColumn("bucket_no", self._bucket(rows))
        with publishing(spark, self._snapshots, period) as snapshot_dir:
            merged_df.hint("rebalance", "bucket_no").write.partitionBy(
                "bucket_no"
            ).parquet(snapshot_dir)
            bucket_paths |= {
                b: f"{snapshot_dir}/bucket_no={b}" for b in changed_buckets
            }
            manifest = [
                (b, path.removeprefix(f"{self._snapshots}/"))
                for b, path in bucket_paths.items()
            ]
            files.write_bytes(
                spark, f"{snapshot_dir}/{MANIFEST}", json.dumps(manifest).encode()
            )

    @property
    def _snapshots(self) -> str:
        return f"{self.folder}/snapshots"

    def _bucket(self, rows: DataFrame) -> Column:
        """Hash keys to buckets. Nearby IDs share a bucket, as inserts and updates tend to cluster."""
        dtypes = dict(rows.dtypes)
        keys = [(name, column(name)) for name in self.keys]
        hash_cols = [
            F.shiftright(key, ID_RUN_BITS) if dtypes[n] == "bigint" else key
            for n, key in keys
        ]
        return (
            F.pmod(F.xxhash64(*hash_cols), F.lit(N_BUCKETS)) if hash_cols else F.lit(0)
        )

    def _rows(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        if not folders:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*folders)

    def _winners(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), F.struct(*self.newest, "_batch"))
        return (
            rows.groupBy(*map(column, self.keys))
            .agg(latest_row.alias("winner"))
            .select("winner.*")
        )


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes on restart."""

    folder: str

    OUTPUT_MODE: ClassVar[str] = "update"

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Implementations must be idempotent."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current result."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job, passing any keyword arguments to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session already configures a state store.
        """
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        spark = stream_df.sparkSession
        defaults = {
            k: v
            for k, v in ROCKSDB_STATE_CONFIG.items()
            if spark.conf.get(k, None) is None
        }
        with session_settings(spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read(stream_df.sparkSession)


class AggregatingJob(StreamJob):
    """A job that upserts the changed groups of a streaming aggregation into one table."""

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[Sequence[str]]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(f"{self.folder}/table", self.SCHEMA, self.KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
