"""Streaming ingestion: exactly-once CSV loading and entry deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.values import column
from foldwise.operators.columns import first_of_duplicates
from foldwise.sources.csv_lines import (
    STATUSES,
    CsvLayout,
    with_source_metadata,
    number_lines,
)
from foldwise.sources.published import publishing, list_versions
from foldwise.streaming.jobs import AggregatingJob, KeyedTable, StreamJob

LINES_PER_BATCH = 2**40
BYTES_PER_BATCH = 8 << 30
"""Micro-batch size limit when processing a backlog. Also bounds a hot key's data per batch."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    # The file stream source accepts a directory or a glob, and only a glob can match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_text_stream(
    spark: SparkSession, path: str, per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files anywhere under a directory. Files must appear atomically."""
    reader = spark.readStream.schema("value string").options(
        lineSep="\n", recursiveFileLookup=True
    )
    if per_batch:
        return reader.option("maxFilesPerTrigger", per_batch).text(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).text(path)


@dataclass
class CsvIngest(StreamJob):
    """Appends valid lines to a typed table, quarantines invalid ones, and counts both per file.

    A file never spans micro-batches, so every line is in the same batch as its header.
    """

    layout: CsvLayout

    OUTPUT_MODE = "append"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return with_source_metadata(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        id_offset = batch_id * LINES_PER_BATCH
        lines_df = number_lines(batch_df).withColumn(
            "line_id", F.col("line_id") + id_offset
        )
        with publishing(spark, f"{self.folder}/loads", batch_id) as version_dir:
            self.layout.ingest(lines_df, version_dir)
        counts = [
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ]
        counts += [
            F.count_if(column(name) == 1).alias(f"n_{name}") for name in self._labels
        ]
        file_counts_df = (
            self.layout.outcomes(spark, version_dir).groupBy("file_name").agg(*counts)
        )
        self._tally.upsert(file_counts_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return per-file counts of lines by status and of valid lines with label 1."""
        return self._tally.read(spark)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.layout.rows(
            spark, *list_versions(spark, f"{self.folder}/loads").values()
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.layout.quarantine(
            spark, *list_versions(spark, f"{self.folder}/loads").values()
        )

    @property
    def _labels(self) -> list[str]:
        return [field.column for field in self.layout.fields if field.kind == "label"]

    @property
    def _tally(self) -> KeyedTable:
        counts_ddl = ", ".join(
            f"`n_{name}` bigint" for name in (*STATUSES, *self._labels)
        )
        return KeyedTable(
            f"{self.folder}/tally", f"file_name string, {counts_ddl}", ["file_name"]
        )


@dataclass
class EntryDeduplicator(AggregatingJob):
    """Deduplicates entries, keeping the lowest ID and the number of copies of each.

    Entries are compared on all ``schema`` columns except ``id_column``.
    """

    schema: str
    id_column: str

    @property
    def table(self) -> KeyedTable:
        key_cols = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name != self.id_column
        ]
        return KeyedTable(
            f"{self.folder}/table", f"{self.schema}, n_copies bigint", key_cols
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        entries_df = stream_df.select(
            *map(column, StructType.fromDDL(self.schema).names)
        )
        return first_of_duplicates(entries_df, self.id_column, copies="n_copies")
