"""Spark session utilities and shared storage for intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Use RocksDB because streaming state retains every ID seen and soon outgrows the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 5
SHUFFLED_ROWS_PER_TASK = 500_000
STORED_BYTES_PER_TASK = "16m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("foldwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def case_sensitive_if_needed(df: DataFrame) -> AbstractContextManager:
    """Return a context that enables case sensitivity if any column names differ only by case."""
    if len({name.lower() for name in df.columns}) == len(set(df.columns)):
        return nullcontext()
    return session_settings(df.sparkSession, {"spark.sql.caseSensitive": "true"})


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="foldwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_by_input_size(n_rows: int, df: DataFrame) -> DataFrame:
    """Like ``materialize``, but scale the partition count with input ``n_rows`` to bound task size.

    Unlike ``repartition``, this preserves map-side partial aggregation, which reduces skew from
    hot keys before a shuffle.
    """
    spark = df.sparkSession
    n_partitions = max(
        get_parallelism(spark), math.ceil(n_rows / SHUFFLED_ROWS_PER_TASK)
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_TASK,
    }
    with session_settings(spark, partition_settings):
        return materialize(df)


def stored(
    df: DataFrame, purpose: str, one_folder_per: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write Parquet to allow column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(*one_folder_per).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as fitted weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work, unless there are already enough input files."""
    n_partitions = get_parallelism(df.sparkSession)
    return df if len(df.inputFiles()) >= n_partitions else df.repartition(n_partitions)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether a measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * 1024 ** " kmgtp".index(unit or " ")


def run_concurrently(
    spark: SparkSession, run: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently and return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), item) for item in items
        ]
        return [future.result() for future in futures]
