"""Read and write well-formed RFC 4180 CSV files with a header. Supports multiline fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.checks import require_columns
from foldwise.functions.csv_text import parse_field_value, is_infinity, infer_field_type
from foldwise.functions.values import column, quoted
from foldwise.operators.ranking import with_presorted_row_number
from foldwise.sources.published import latest, publishing

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    has_strings = any(
        dtype == "string" for name, dtype in df.dtypes if name not in partition_by
    )
    # By default, the writer does not quote a field that contains a bare carriage return.
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=has_strings)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    row_id: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header. Empty fields, NA, N/A, NaN and null become null.

    If ``schema`` is given, columns are selected by name and a value that cannot be cast fails the
    job. Otherwise, the narrowest type that fits all values is inferred for each column. If the
    ``row_id`` column is not in the files, it is added as a row number in file order.

    In multiline mode, each file is read by one task. Disable ``multi_line`` to allow splitting.
    """
    # By default, the reader treats a NUL character next to a quote as an escape character.
    reader = spark.read.options(
        **_CSV_OPTIONS, charToEscapeQuoteEscaping='"', multiLine=multi_line
    )
    raw_df = reader.csv(path, enforceSchema=False, mode="FAILFAST")
    names = raw_df.columns
    added_cols = [row_id] if row_id and row_id not in names else []
    if added_cols:
        with_metadata_df = raw_df.select(
            "*", "_metadata.file_path", "_metadata.file_block_start"
        )
        split_cols = ["_file", "_start"]
        raw_df = with_presorted_row_number(
            with_metadata_df.toDF(*names, *split_cols), split_cols, row_id
        )
    strings_df = raw_df.select(
        *map(column, added_cols),
        *[parse_field_value(column(n)).alias(n) for n in names],
    )
    if schema is None:
        dtypes = strings_df.agg(
            *[F.max(_infer_value_type(column(name))) for name in names]
        ).first()
        schema = ", ".join(
            f"{quoted(name)} {dtype or 'double'}" for name, dtype in zip(names, dtypes)
        )
    fields = [
        field for field in StructType.fromDDL(schema) if field.name not in added_cols
    ]
    require_columns(strings_df, [field.name for field in fields], "read_csv")
    typed_cols = [
        _parse_column(field.name, field.dataType.simpleString()) for field in fields
    ]
    return strings_df.select(*map(column, added_cols), *typed_cols)


def _infer_value_type(value: Column) -> Column:
    """Infer the type of a value, treating infinity literals as doubles."""
    return F.when(is_infinity(value), "double").otherwise(infer_field_type(value))


def _parse_column(name: str, dtype: str) -> Column:
    text = column(name)
    if dtype == "string":
        return text
    cast_error = F.raise_error(
        F.concat(F.lit(f"read_csv: {name!r} must be {dtype} but holds "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(dtype), cast_error)).alias(
        name
    )


def export_csv(df: DataFrame, output: str, partition_by: Sequence[str] = ()) -> str:
    """Publish a DataFrame as CSV, superseding any previous export to the same ``output``.

    Returns the version directory, which any CSV reader can open. ``output/_CURRENT`` points to it.
    """
    with publishing(df.sparkSession, output) as version_dir:
        write_csv(df, version_dir, partition_by)
    return version_dir


def read_export(
    spark: SparkSession, output: str, schema: str | None = None
) -> DataFrame:
    return read_csv(spark, latest(spark, output), schema)
