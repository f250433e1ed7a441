"""Operators to rename, drop and assemble columns, and to deduplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import to_column_names, require_columns, require_numeric
from foldwise.functions.values import column, nan_to_null
from foldwise.operators.stages import Stage


@dataclass
class RenameColumns(Stage):
    """Rename columns simultaneously, so names can be swapped or reused."""

    names: dict[str, str]

    def __post_init__(self) -> None:
        super().__post_init__()
        if not isinstance(self.names, dict):
            raise TypeError(
                f"RenameColumns: expected a dict, got {type(self.names).__name__}"
            )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.names, "RenameColumns")
        new_names = [self.names.get(name, name) for name in df.columns]
        if duplicates := sorted(
            {name for name in new_names if new_names.count(name) > 1}
        ):
            raise ValueError(
                f"RenameColumns: several columns would be named {duplicates}"
            )
        return df.toDF(*new_names)


@dataclass
class DropColumns(Stage):
    """Drop columns. Unlike ``DataFrame.drop``, this raises an error if a column is missing."""

    columns: str | Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, to_column_names(self.columns), "DropColumns")
        return df.drop(*to_column_names(self.columns))


def assemble_features(
    df: DataFrame, input_cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Replace numeric columns with one array column in the given order. Missing values are null."""
    require_numeric(df, input_cols, "assemble_features")
    feature_array = F.array(
        *[nan_to_null(df, name).cast("double") for name in input_cols]
    )
    passthrough_cols = [column(name) for name in df.columns if name not in input_cols]
    return df.select(*passthrough_cols, feature_array.alias(output_col))


def first_of_duplicates(
    df: DataFrame, id_column: str, copies: str | None = None
) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id. NaN is treated as null.

    Partial aggregation merges duplicates before the shuffle, so frequent rows do not cause skew.
    ``copies`` names an optional column for each group's row count. Supports streaming DataFrames.
    """
    require_columns(df, [id_column], "first_of_duplicates")
    key_cols = [
        nan_to_null(df, name).alias(name) for name in df.columns if name != id_column
    ]
    count_exprs = [F.count("*").alias(copies)] if copies else []
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.min(column(id_column)).alias(id_column), *count_exprs
    )
    return deduplicated_df.select(
        *map(column, df.columns + ([copies] if copies else []))
    )
