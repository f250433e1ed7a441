"""Parse possibly malformed CSV files line by line, so a bad line does not affect the others.

A lines DataFrame has ``line_id`` (increasing within each file), ``file_name`` and ``line_text``.
Each file's header is its first non-empty line.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.csv_text import (
    parse_field_value,
    is_decimal,
    infer_field_type,
    split_fields,
    strip_carriage_return,
)
from foldwise.functions.values import column, quoted
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_presorted_row_number
from foldwise.session import materialize
from foldwise.sources.published import publishing

STATUSES = ("ok", "bad_header", "bad_record", "bad_number", "bad_label")
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_text string, status string"
_SPARK_TYPES = {"text": "string", "number": "double", "label": "int"}


class Field(NamedTuple):
    """A CSV field's header name, target column and kind: "text", "number" or "label".

    If ``any_case`` is set, the header name is matched case-insensitively.
    """

    header: str
    column: str
    kind: str
    any_case: bool = False

    def place_in(self, header: Column) -> Column:
        if not self.any_case:
            return F.array_position(header, self.header)
        return F.array_position(
            F.transform(header, lambda n: F.lower(n)), self.header.lower()
        )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Convert ``with_source_metadata`` output to a lines DataFrame. Large files stay split."""
    lines_df = with_presorted_row_number(df, ["file_name", "split_start"], "line_id")
    return lines_df.select("line_id", "file_name", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return number_lines(with_source_metadata(spark.read.text(path, lineSep="\n")))


def _join_headers(lines_df: DataFrame, *header_exprs: Column) -> DataFrame:
    """Split non-empty lines into ``fields`` and join expressions over their file's ``header``."""
    lines_df = lines_df.withColumn("text", strip_carriage_return(F.col("line_text")))
    lines_df = lines_df.filter("text != ''")
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        split_fields(F.min_by("text", "line_id")).alias("header"),
    )
    headers_df = materialize(headers_df.select("file_name", "header_id", *header_exprs))
    joined_df = LookupTable.of(headers_df, ["file_name"]).attach(lines_df)
    return joined_df.withColumn("fields", split_fields(F.col("text")))


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file and count its present and missing values.

    Lines with malformed quoting or the wrong number of fields are ignored.
    """
    cells_df = (
        _join_headers(lines_df, F.array_size("header").alias("width"))
        .select(
            "file_name",
            F.expr("line_id != header_id AS is_data"),
            F.expr(
                "posexplode(if(array_size(fields) = width, fields, NULL)) AS (place, field)"
            ),
        )
        .withColumn("value", parse_field_value(F.col("field")))
    )
    widest_type = F.max(F.when(F.col("is_data"), infer_field_type(F.col("value"))))
    return cells_df.groupBy("file_name", F.expr("place + 1 AS column_no")).agg(
        F.expr("max(field) FILTER (WHERE NOT is_data) AS column_name"),
        F.coalesce(widest_type, F.lit("double")).alias("inferred_type"),
        F.expr("count_if(is_data AND value IS NOT NULL) AS n_values"),
        F.expr("count_if(is_data AND value IS NULL) AS n_missing"),
    )


@dataclass(frozen=True)
class CsvLayout:
    """The expected fields of a CSV file. The header may list them in any order."""

    fields: Sequence[Field]

    @property
    def row_schema(self) -> str:
        column_defs = [
            f"{quoted(field.column)} {_SPARK_TYPES[field.kind]}"
            for field in self.fields
        ]
        return ", ".join(["line_id bigint", "file_name string", *column_defs])

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Return each data line with its validation ``status`` and, if "ok", its typed values."""
        n_fields = len(self.fields)
        positions = F.array(*[field.place_in(F.col("header")) for field in self.fields])
        is_valid_header = (F.array_size("header") == n_fields) & (
            F.array_min(positions) > 0
        )
        records_df = _join_headers(
            lines_df, F.when(is_valid_header, positions).alias("places")
        )
        text_cols = {
            f"_text_{i}": parse_field_value(
                F.expr(f"get(fields, int(places[{i}]) - 1)")
            )
            for i in range(n_fields)
        }
        records_df = records_df.filter("line_id != header_id").withColumns(text_cols)

        field_cols = [
            (field, F.col(name)) for field, name in zip(self.fields, text_cols)
        ]
        status = F.when(F.col("places").isNull(), "bad_header")
        status = status.when(~F.array_size("fields").eqNullSafe(n_fields), "bad_record")
        for text in (text for field, text in field_cols if field.kind == "number"):
            status = status.when(~is_decimal(text), "bad_number")
        for text in (text for field, text in field_cols if field.kind == "label"):
            status = status.when(~text.isin("0", "1"), "bad_label")
        is_ok = F.col("status") == "ok"
        value_cols = [
            F.when(is_ok, text.try_cast(_SPARK_TYPES[f.kind])).alias(f.column)
            for f, text in field_cols
        ]
        records_df = records_df.withColumn("status", status.otherwise("ok"))
        return records_df.select(
            "line_id", "file_name", "line_text", "status", *value_cols
        )

    def ingest(self, lines_df: DataFrame, folder: str) -> None:
        """Write valid lines to the typed ``rows`` table and invalid lines to ``quarantine``."""
        parsed_df = materialize(self.parse(lines_df))
        value_cols = [column(field.column) for field in self.fields]
        valid_df = parsed_df.filter("status = 'ok'").select(
            "line_id", "file_name", *value_cols
        )
        valid_df.write.parquet(f"{folder}/rows")
        invalid_df = parsed_df.filter("status != 'ok'").select(
            "line_id", "file_name", "line_text", "status"
        )
        invalid_df.write.parquet(f"{folder}/quarantine")

    def publish(self, lines_df: DataFrame, output: str) -> DataFrame:
        """Ingest the lines, superseding any previous load, and return their ``outcomes``."""
        with publishing(lines_df.sparkSession, output) as version_dir:
            self.ingest(lines_df, version_dir)
        return self.outcomes(lines_df.sparkSession, version_dir)

    def rows(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Read the typed rows that ``ingest`` wrote to the given directories."""
        return spark.read.schema(self.row_schema).parquet(
            *[f"{f}/rows" for f in folders]
        )

    def quarantine(self, spark: SparkSession, *folders: str) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(
            *[f"{f}/quarantine" for f in folders]
        )

    def outcomes(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Return the union of valid and quarantined lines, with their status and values."""
        valid_df = self.rows(spark, *folders).withColumn("status", F.lit("ok"))
        combined_df = valid_df.unionByName(
            self.quarantine(spark, *folders), allowMissingColumns=True
        )
        value_cols = [column(field.column) for field in self.fields]
        return combined_df.select("line_id", "file_name", "status", *value_cols)
