"""Distributed row numbering and bucketing that avoid sorting a whole group in one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.operators.joins import LookupTable
from foldwise.session import create_local_dataframe, materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add ``row_number()`` over ``order_by`` within each ``by`` group, for groups of any size.

    Range partitioning splits the rows into sorted runs of similar size, numbered independently.
    ``size`` names an optional output column for the group's row count.
    """
    sort_keys = [*map(column, by), *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.withColumn("_run", F.spark_partition_id())
    return with_presorted_row_number(sorted_df, ["_run"], output_col, by, size).drop(
        "_run"
    )


def with_presorted_row_number(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add row numbers to presorted data, ordered by ``run_cols`` and then by read order.

    The rows of each group and run must be contiguous in one partition, as in a file split.
    Only the run lengths are summed across tasks.
    """
    indexed_df = materialize(df.withColumn("_slot", F.monotonically_increasing_id()))
    run_stats_df = indexed_df.groupBy(*map(column, [*by, *run_cols])).agg(
        F.count("*").alias("_rows"), F.max("_slot").alias("_last")
    )
    offsets = (
        _compute_group_offsets(run_stats_df, run_cols, by)
        if by
        else _compute_offsets(run_stats_df, run_cols)
    )
    numbered_df = offsets.attach(indexed_df).withColumn(
        output_col, F.expr("_slot + _shift")
    )
    numbered_df = numbered_df.withColumnRenamed("_size", size) if size else numbered_df
    return numbered_df.drop("_slot", "_shift", "_size")


def _compute_offsets(run_stats_df: DataFrame, run_cols: Sequence[str]) -> LookupTable:
    """Compute the offset that converts each run's ``_slot`` ids to row numbers.

    There is only one run per task or file split, so the runs are collected to the driver.
    """
    runs, offsets = sorted(run_stats_df.collect()), []
    cumulative_rows = list(accumulate(n_rows for *_, n_rows, _ in runs))
    for (*key, _, last_id), last_row_number in zip(runs, cumulative_rows):
        offsets.append((*key, last_row_number - last_id, cumulative_rows[-1]))
    schema = f"{run_stats_df.select(*map(column, run_cols)).schema.toDDL()}, _shift bigint, _size bigint"
    return LookupTable.of(
        create_local_dataframe(run_stats_df.sparkSession, offsets, schema), run_cols
    )


def _compute_group_offsets(
    run_stats_df: DataFrame, run_cols: Sequence[str], by: Sequence[str]
) -> LookupTable:
    window = Window.partitionBy(*map(column, by))
    cumulative_rows = F.sum("_rows").over(window.orderBy(*map(column, run_cols)))
    offsets_df = run_stats_df.select(
        *map(column, [*by, *run_cols]),
        (cumulative_rows - F.col("_last")).alias("_shift"),
        F.sum("_rows").over(window).alias("_size"),
    )
    return LookupTable.of(offsets_df, [*by, *run_cols])


def with_bucket_index(
    df: DataFrame, input_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add the number of distinct ``bounds`` at or below each finite value, using binary search."""
    if not bounds:
        return df.withColumn(output_col, F.lit(0))
    # Adding zero normalises -0.0 to 0.0, which the search would otherwise treat as distinct.
    splits = [-math.inf, *sorted({bound + 0.0 for bound in bounds}), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol=output_col, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", column(input_col) + 0.0))
    return bucketed_df.withColumn(output_col, column(output_col).cast("int")).drop(
        "_value"
    )
