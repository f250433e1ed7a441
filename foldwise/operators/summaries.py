"""Descriptive statistics that ignore null, NaN and infinite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_numeric
from foldwise.functions.values import column, finite
from foldwise.operators.quantiles import QUARTILES, SKETCH_ACCURACY, compute_quartiles
from foldwise.session import create_local_dataframe


def stable_stddev(value: Column, sample: bool = True) -> Column:
    """Return a standard deviation aggregate that is exactly 0 for equal values, in any order."""
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return stddev * (F.min(value) < F.max(value)).cast("int")


def _summary_aggregates(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean"),
        stable_stddev(value).alias("std"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with count, mean, sample stddev, min, max and exact quartiles."""
    require_numeric(df, columns, "describe")
    stats = df.agg(
        *[F.struct(*_summary_aggregates(finite(name))) for name in columns]
    ).first()
    quartiles = compute_quartiles(df, columns)
    rows = [
        (name, n, mean, std, minimum, *quartiles[name], maximum)
        for name, (n, mean, std, minimum, maximum) in zip(columns, stats)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, n_values bigint, mean double, std double, minimum double, "
        "q1 double, median double, q3 double, maximum double",
    )


def describe_groups(
    df: DataFrame, column_name: str, by: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute the ``describe`` statistics for one column per group, in a single aggregation.

    Quartiles are approximate, with a rank error of at most 0.01% of the group size.
    ``small_groups`` computes exact quartiles by buffering each group's values in memory, which
    suits small groups such as per-fold results.
    """
    require_numeric(df, [column_name], "describe_groups")
    value = finite(column_name)
    if small_groups:
        quartiles = F.percentile(value, QUARTILES)
    else:
        quartiles = F.percentile_approx(value, QUARTILES, SKETCH_ACCURACY)
    summary = df.groupBy(*map(column, by)).agg(
        *_summary_aggregates(value), quartiles.alias("three")
    )
    quartile_cols = [
        F.col("three")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))
    ]
    return summary.select(
        *map(column, by),
        "n_values",
        "mean",
        "std",
        "minimum",
        *quartile_cols,
        "maximum"
    )
