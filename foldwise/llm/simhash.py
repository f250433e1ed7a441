"""Near-duplicate detection and removal using SimHash fingerprints (Charikar 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.batches import make_text_udf
from foldwise.llm.components import connected_components
from foldwise.llm.hamming_grid import find_near_duplicate_edges
from foldwise.llm.tables import ROW_KEY, row_key, exclude_documents
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize

SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, A-Z are lowercased, and every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    return make_text_udf(
        lambda: partial(_compute_fingerprints, length=shingle_words), "bigint"
    )(text)


def _compute_fingerprints(texts: list[bytes], length: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts):
        words = text.lower().split()
        shingles = zip(
            *(islice(words, offset, None) for offset in range(min(length, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    **grid_options,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    group's smallest id) and ``is_first`` (true for rows with that id and its text). Null ids sort
    last, and ties on id are broken by text hash. Null and blank texts have fingerprint 0 and are
    linked like any other text. ``grid_options`` are passed to ``find_near_duplicate_edges``.

    Texts are scanned once and never shuffled. Fingerprints are deduplicated before the join.
    """
    fingerprint_col = fingerprint(column(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(*row_key(id_column, text_column), fingerprint_col)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, **grid_options
        )
    )
    root_lookup = LookupTable.of(roots.toDF("fingerprint", "root"), ["fingerprint"])

    def with_root(df: DataFrame) -> DataFrame:
        return root_lookup.attach(df).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    representatives = materialize(
        with_root(distinct).groupBy("root").agg(F.min("first").alias("first"))
    )
    return (
        LookupTable.of(representatives, ["root"])
        .attach(with_root(fingerprints))
        .select(
            *ROW_KEY,
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == sort_key).alias("is_first"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``group_near_duplicates``.

    If several rows share that id and text, keep the one whose JSON representation sorts first.
    """
    groups = materialize(group_near_duplicates(docs, id_column, text_column, **options))
    tied_keys = materialize(
        groups.filter("is_first")
        .groupBy(ROW_KEY)
        .count()
        .filter("count > 1")
        .select(ROW_KEY)
    )
    duplicate_keys = groups.filter("NOT is_first").select(ROW_KEY)
    unique_docs = exclude_documents(
        docs, duplicate_keys.union(tied_keys), id_column, text_column
    )
    tied_lookup = LookupTable.of(tied_keys, ROW_KEY)
    if not tied_lookup.n_rows:
        return unique_docs
    keyed_docs = docs.select(
        *row_key(id_column, text_column), F.struct("*").alias("document")
    )
    first_document = F.min_by("document", F.to_json("document")).alias("document")
    deduplicated = (
        tied_lookup.attach(keyed_docs, "left_semi").groupBy(ROW_KEY).agg(first_document)
    )
    return unique_docs.union(deduplicated.select("document.*"))
