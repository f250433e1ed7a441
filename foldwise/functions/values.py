"""Scalar column expressions for missing values, clipping, thresholding and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

TIE_DECIMALS = 9
"""Distances and scores are compared at this precision so floating-point error cannot break ties."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def _finite_sql(name: str, fallback: str) -> str:
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, {fallback})"


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_sql(name, "NULL"))


def is_finite(name: str) -> Column:
    """Check for finite values with a range predicate that can be pushed down to a Parquet scan.

    The range excludes NaN because Spark sorts it above infinity.
    """
    return F.expr(
        f"{quoted(name)} > double('-Infinity') AND {quoted(name)} < double('Infinity')"
    )


def is_binary_label(name: str) -> Column:
    return column(name).isin(0, 1)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a floating-point column. Other types are returned unchanged."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
    return column(name)


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble numeric columns into an array, using NaN for null and non-finite values."""
    return F.expr(
        "array({})".format(", ".join(_finite_sql(n, "double('NaN')") for n in names))
    )


def is_complete(names: Sequence[str]) -> Column:
    """Check whether all the columns are finite. The result is never null."""
    return F.expr(
        " AND ".join(f"{_finite_sql(name, 'NULL')} IS NOT NULL" for name in names)
    )


def double(value: float | None) -> Column:
    """Return a fitted statistic as a double literal, or a typed null if it is None."""
    return F.expr("double(NULL)") if value is None else F.lit(float(value))


def clip_to_bounds(name: str, lower: float | None, upper: float | None) -> Column:
    """Clip finite values to the bounds and return null otherwise. A None bound is ignored."""
    return F.when(
        is_finite(name), F.least(F.greatest(column(name), double(lower)), double(upper))
    )


def decide(score: Column, threshold: float = 0.5, inclusive: bool = False) -> Column:
    """Threshold a score to a 0/1 prediction. A null or NaN score returns null."""
    is_positive = score >= threshold if inclusive else score > threshold
    return F.when(~F.isnan(score), is_positive.cast("int"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round in floating point like NumPy. ``round`` and ``bround`` use the decimal form instead."""
    return F.rint(value * 10**decimals) / 10**decimals


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def random_sort_key(seed: int | Column, row_id: Column) -> Column:
    """Hash the seed and id to a random sort key that is stable under retries and repartitioning."""
    return F.md5(F.concat_ws(":", F.lit(seed), row_id))
