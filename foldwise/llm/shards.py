"""Write a corpus as binary shards of token ids, in training order.

Each document's token ids, followed by an EOS id, are concatenated into one stream and split into
fixed-length sequences. A keyed permutation assigns each sequence a global *slot*, and each slot
range is one file of fixed-stride records. A trainer reads sequentially and resumes with one seek.

    manifest.json        the ShardLayout; written last, so it marks the folder as complete
    shard-000000.bin     consecutive sequences of little-endian token ids
    index/               Parquet: slot, sequence_no, shard, byte_offset, n_tokens, crc32, doc_ids;
                         one file per shard, which marks that shard as complete
    _started.json        the layout and a digest of the tokens, used to validate a resumed run
"""

import json
import math
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.feistel import FeistelPermutation
from foldwise.llm.vocabularies import Vocabulary
from foldwise.session import (
    ddl_to_arrow_schema,
    create_local_dataframe,
    new_scratch_path,
    session_settings,
)
from foldwise.sources import files

STREAM_BUCKETS = 1 << 16
MIN_SEQUENCES_PER_SHARD = 1024
MAX_DEFAULT_SHARDS = 1 << 17
INDEX_ROWS_PER_BATCH = 4096
STARTED_MARKER = "_started.json"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (unescaped, local if no scheme) to a filesystem and path."""
    uri = folder if ":/" in folder else f"file:{os.path.abspath(folder)}"
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot in the shard files."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int

    @classmethod
    def read(cls, folder: str) -> Self:
        fs, path = _resolve_file_system(folder)
        with fs.open_input_stream(f"{path}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps sequence numbers in the stream to slots."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _index_name(shard: int) -> str:
    return f"shard-{shard:06d}.parquet"


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``. No Spark session is required."""
    layout, (fs, path) = ShardLayout.read(folder), _resolve_file_system(folder)
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(
                min(n_skipped * layout.stride, file.size())
                if shard == first_shard
                else 0
            )
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    key: int = 0,
    sequences_per_shard: int | None = None,
    waves: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all documents to a new ``folder`` and return its index, one row per sequence.

    Every row is written once, including duplicates; null or empty text produces only an EOS id. The
    stream's last sequence is padded with EOS ids. The output bytes depend only on the rows and the
    parameters, not on partitioning or retries. Shards hold 1,024 sequences by default, or more if
    that would create over 131,072 files. They are written in ``waves``, each of which shuffles only
    its own tokens, so scratch disks never hold a second copy of the corpus.

    To resume an interrupted run, pass the same folder; completed waves are skipped. Raises an error
    if the tokens or layout differ from that run, or if the folder contains anything else.
    """
    spark = docs.sparkSession
    if (
        min(
            sequence_length,
            waves,
            1 if sequences_per_shard is None else sequences_per_shard,
        )
        < 1
    ):
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    folder = _find_incomplete_run(spark, folder) or files.create_folder(spark, folder)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        tokens_df, n_tokens, digest = _build_token_stream(
            docs, vocabulary, id_column, text_column
        )
        sequences_per_shard = sequences_per_shard or max(
            MIN_SEQUENCES_PER_SHARD,
            math.ceil(n_tokens / sequence_length / MAX_DEFAULT_SHARDS),
        )
        shard_format = sequence_length, sequences_per_shard, vocabulary.dtype.str
        layout = ShardLayout(n_tokens, *shard_format, vocabulary.end_id, key)
        index_files = _start(folder, layout, digest)
        fragments = _split_into_fragments(tokens_df, layout)
        for wave in batched(
            range(layout.n_shards), max(math.ceil(layout.n_shards / waves), 1)
        ):
            if not index_files.issuperset(map(_index_name, wave)):
                _write_wave(fragments, folder, layout, wave)
    _write_json_atomic(folder, "manifest.json", asdict(layout))
    return spark.read.schema(_index_schema(fragments)).parquet(f"{folder}/index")


def _find_incomplete_run(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's full URI if it contains an incomplete run, otherwise ``None``."""
    marker_paths = files.glob_paths(spark, f"{folder}/{STARTED_MARKER}")
    if not marker_paths or files.any_matches(spark, f"{folder}/manifest.json"):
        return None
    return marker_paths[0].removesuffix(f"/{STARTED_MARKER}")


def _start(folder: str, layout: ShardLayout, digest: int) -> set[str]:
    """Create or validate the start marker and return the names of existing index files."""
    (fs, path), run_metadata = _resolve_file_system(folder), {
        **asdict(layout),
        "digest": digest,
    }
    if not fs.get_file_info(f"{path}/{STARTED_MARKER}").is_file:
        _write_json_atomic(folder, STARTED_MARKER, run_metadata)
    with fs.open_input_stream(f"{path}/{STARTED_MARKER}") as marker:
        if json.loads(marker.read()) != run_metadata:
            raise FileExistsError(
                f"{folder} holds a stopped run with other tokens or settings"
            )
    fs.create_dir(f"{path}/index")
    return {file.base_name for file in fs.get_file_info(FileSelector(f"{path}/index"))}


@contextmanager
def _open_atomic(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/.unfinished-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def _write_json_atomic(folder: str, name: str, content: dict) -> None:
    with _open_atomic(folder, name) as file:
        file.write(json.dumps(content).encode())


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, id_column: str, text_column: str
) -> tuple[DataFrame, int, int]:
    """Return each document's ``ids`` and ``start`` offset, plus the stream's length and digest.

    Documents are ordered by hash to interleave their sources. Offsets are a running sum within each
    of a fixed number of buckets plus the totals of preceding buckets, which avoids a global sort.
    """
    spark = docs.sparkSession
    eos_bytes = np.array([vocabulary.end_id], vocabulary.dtype).tobytes()
    tokenized_df = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(column(id_column), column(text_column)).alias("draw"),
        F.concat(vocabulary.packed_ids(column(text_column)), F.lit(eos_bytes)).alias(
            "ids"
        ),
    ).withColumn("bucket", F.pmod("draw", F.lit(STREAM_BUCKETS)))
    size = F.expr(f"octet_length(ids) div {vocabulary.dtype.itemsize}")
    bucket_window = Window.partitionBy("bucket").orderBy("draw", "doc_id")
    end_offset = F.sum(size).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed_df = tokenized_df.withColumns(
        {"size": size, "start": end_offset - size}
    ).drop("draw")
    bucketed_df = bucketed_df.withColumn("digest", F.xxhash64("doc_id", "start", "ids"))
    path = new_scratch_path(spark, "tokens")
    bucketed_df.write.parquet(path, compression="zstd")
    bucketed_df = spark.read.schema(bucketed_df.schema).parquet(path)

    bucket_stats = sorted(
        bucketed_df.groupBy("bucket").agg(F.sum("size"), F.bit_xor("digest")).collect()
    )
    bucket_sizes = {bucket: n_tokens for bucket, n_tokens, _ in bucket_stats}
    bucket_offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    offsets_df = F.broadcast(
        create_local_dataframe(spark, bucket_offsets, "bucket bigint, shift bigint")
    )
    tokens_df = bucketed_df.join(offsets_df, "bucket").withColumn(
        "start", F.expr("start + shift")
    )
    return (
        tokens_df,
        sum(bucket_sizes.values()),
        sum(digest for *_, digest in bucket_stats) % 2**63,
    )


def _split_into_fragments(tokens_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each fragment a slot and shard."""

    @F.arrow_udf("bigint")
    def compute_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(layout.permutation.forward(sequence_numbers.to_numpy()))

    length = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    spans_df = tokens_df.withColumn(
        "sequence_no",
        F.expr(
            f"explode(sequence(start div {length}, (start + size - 1) div {length}))"
        ),
    ).withColumn("skip", F.expr(f"greatest(sequence_no * {length} - start, 0)"))
    capacity_sql = f"(sequence_no + 1) * {length} - start - skip"
    fragments = spans_df.selectExpr(
        "sequence_no",
        "doc_id",
        "start",
        f"substring(ids, int(skip * {itemsize}) + 1, int(({capacity_sql}) * {itemsize})) AS ids",
    )
    # Mark the UDF nondeterministic so filtering on the shard does not evaluate it twice.
    with_slots_df = fragments.withColumn(
        "slot", compute_slots.asNondeterministic()("sequence_no")
    )
    return with_slots_df.withColumn(
        "shard", F.expr(f"int(slot div {layout.sequences_per_shard})")
    )


def _index_schema(fragments: DataFrame) -> str:
    return (
        "slot bigint, sequence_no bigint, shard bigint, byte_offset bigint, n_tokens bigint, "
        f"crc32 bigint, doc_ids array<{dict(fragments.dtypes)['doc_id']}>"
    )


def _write_wave(
    fragments: DataFrame, folder: str, layout: ShardLayout, wave: Sequence[int]
) -> None:
    """Write a contiguous range of shards and their index files, using one task per shard."""
    wave_df = fragments.filter(F.col("shard").between(wave[0], wave[-1]))
    sorted_df = wave_df.repartitionById(len(wave), "shard").sortWithinPartitions(
        "slot", "start"
    )
    output_df = sorted_df.select("shard", "slot", "sequence_no", "doc_id", "ids")
    write_partition = partial(
        _write_shards, folder, layout, ddl_to_arrow_schema(_index_schema(fragments))
    )
    output_df.mapInArrow(write_partition, "shard bigint").collect()


def _write_shards(
    folder: str,
    layout: ShardLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch))
    )
    for shard, fragments in groupby(rows, key=lambda row: row[0]):
        index_rows = _write_shard(folder, layout, shard, fragments)
        name = f"index/{_index_name(shard)}"
        with _open_atomic(folder, name) as file, pq.ParquetWriter(
            file, schema
        ) as writer:
            for entries in batched(index_rows, INDEX_ROWS_PER_BATCH):
                writer.write_batch(pa.record_batch(list(zip(*entries)), schema=schema))
        yield pa.record_batch({"shard": [shard]})


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, fragments: Iterable[tuple]
) -> Iterator[tuple]:
    """Stream sorted fragments to a shard file and yield its index rows.

    The write is idempotent: retried or speculative tasks produce the same bytes, so it does not
    matter which finishes last.
    """
    eos_bytes = np.array([layout.end_id], layout.dtype).tobytes()
    with _open_atomic(folder, shard_name(shard)) as file:
        for (slot, sequence_no), rows in groupby(fragments, key=lambda row: row[1:3]):
            *_, doc_ids, parts = zip(*rows)
            record = b"".join(parts)
            n_tokens = len(record) // len(eos_bytes)
            record += eos_bytes * (layout.sequence_length - n_tokens)
            file.write(record)
            offset = slot % layout.sequences_per_shard * layout.stride
            yield slot, sequence_no, shard, offset, n_tokens, zlib.crc32(
                record
            ), doc_ids
