"""Bloom filter joins that prefilter a large table at scan time, before costly work or a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20
"""Maximum number of 64-bit words in the broadcast filter, regardless of the number of keys."""


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame, hash_sql: str) -> DataFrame:
    """Return all rows whose 64-bit hash occurs in ``keys_df``, plus some false positives.

    An exact join must follow. ``hash_sql`` must be valid against both DataFrames. The false
    positive rate climbs beyond roughly ten million hashes.
    """
    return _probe_bloom_filter(rows, keys_df, hash_sql, "left_semi")


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame, hash_sql: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _probe_bloom_filter(rows, keys_df, hash_sql, "left_anti")


def _probe_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, hash_sql: str, how: str
) -> DataFrame:
    word_index = F.expr(f"{hash_sql} & {FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(f"(1L << int(({hash_sql} >>> {n}) & 63))" for n in (40, 46, 52))
    )
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    join_condition = (word_index == F.col("word")) & (
        mask.bitwiseAND(F.col("bits")) == mask
    )
    return rows.join(F.broadcast(bloom_df), join_condition, how)
