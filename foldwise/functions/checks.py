"""Schema and configuration validation. None of these checks triggers a Spark job."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_columns(df: DataFrame, columns: Iterable[str], stage: str) -> None:
    """Raise if any required columns are missing, listing all of them in the error."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"{stage}: expected a DataFrame, got {type(df).__name__}")
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(
            f"{stage}: unknown columns {missing}; the table has {df.columns}"
        )


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def require_numeric(df: DataFrame, columns: Collection[str], stage: str) -> None:
    """Raise if any of the columns are missing or non-numeric, listing them in the error."""
    require_columns(df, columns, stage)
    non_numeric = [name for name in columns if not is_numeric(df, name)]
    if non_numeric:
        raise TypeError(f"{stage}: columns {non_numeric} are not numeric")


def require_choice(value: object, choices: Collection, setting: str) -> None:
    if value not in choices:
        raise ValueError(f"{setting} must be one of {list(choices)}, not {value!r}")


def to_column_names(columns: str | Iterable[str]) -> list[str]:
    """Convert a single column name or an iterable of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)
