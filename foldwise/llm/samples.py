"""Bounded samples of labelled texts for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import materialize

MAX_CLASSES = 1000


def class_sizes(labels: DataFrame) -> dict:
    """Count rows per ``label``. Raise ``ValueError`` for more than ``MAX_CLASSES`` labels."""
    counts = (
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"cannot fit a classifier on more than {MAX_CLASSES} different labels"
        )
    return dict(counts)


def stratified_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts, up to ``max_rows`` and ``max_bytes`` per ``label``.

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a non-null ``label``. The
    ids with the lowest hashes are selected, so the sample does not depend on partitioning or row
    order, and only the selected texts are shuffled.
    """
    id_hash = F.xxhash64("doc_id")
    # Pre-filter by hash so the window below does not sort a large class in a single task.
    fraction_entries = [
        F.lit(item)
        for label, n_rows in class_sizes(labels.distinct()).items()
        for item in (label, (2 * max_rows + 100) / n_rows)
    ]
    fraction = (
        F.create_map(*fraction_entries)[F.col("label")]
        if fraction_entries
        else F.lit(0.0)
    )
    label_window = Window.partitionBy("label")
    sampled_ids_df = (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .withColumn(
            "place", F.row_number().over(label_window.orderBy(id_hash, "doc_id"))
        )
        .filter(F.col("place") <= max_rows)
    )

    n_bytes = F.octet_length("text")
    sampled_df = texts.join(F.broadcast(sampled_ids_df), "doc_id").filter(
        n_bytes <= max_bytes
    )
    unique_docs_df = sampled_df.groupBy("label", "place").agg(
        F.min("text").alias("text")
    )
    unique_texts_df = unique_docs_df.groupBy("label", "text").agg(
        F.min("place").alias("place")
    )
    # Sort oversized texts last so they cannot exhaust the byte budget ahead of smaller ones.
    budget_window = label_window.orderBy(
        n_bytes > 100 * max_bytes / max_rows, "place", "text"
    )
    cumulative_df = unique_texts_df.withColumn(
        "bytes_so_far", F.sum(n_bytes).over(budget_window)
    )
    return materialize(
        cumulative_df.filter(F.col("bytes_so_far") <= max_bytes).select("label", "text")
    )
