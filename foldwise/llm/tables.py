"""Corpus table schemas and helpers for reading, keying and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.bloom import bloom_semi_join, bloom_anti_join
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize
from foldwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
ROW_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the test split, the third of ids that no model trains on."""
    return F.coalesce(F.crc32(column(id_column).cast("string")) % 3 == 1, F.lit(False))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns. The text hash distinguishes texts with null or duplicate ids."""
    return [
        column(id_column).alias("doc_id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    ]


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``ROW_KEY``, preserving all columns.

    A Bloom filter limits the join to possible matches, so other documents are never shuffled.
    """
    key_lookup = LookupTable.of(
        materialize(excluded_keys.select(ROW_KEY).distinct()), ROW_KEY
    )
    keyed_docs = docs.select(
        *row_key(id_column, text_column), F.struct("*").alias("document")
    )
    bloom_args = keyed_docs, key_lookup.frame, f"xxhash64({', '.join(ROW_KEY)})"
    false_positives = key_lookup.attach(bloom_semi_join(*bloom_args), "left_anti")
    return bloom_anti_join(*bloom_args).union(false_positives).select("document.*")
