"""Replace column values using mappings, and audit mapping coverage."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from numbers import Number

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.checks import is_numeric, require_choice, require_columns
from foldwise.functions.values import column, nan_to_null
from foldwise.operators.joins import LookupTable
from foldwise.operators.stages import Learner, Stage
from foldwise.session import create_local_dataframe

log = logging.getLogger(__name__)

MAX_LOGGED_FINDINGS = 20

Keys = Collection | DataFrame
"""Mapping keys, as a collection of values or a single-column DataFrame."""


def _is_missing(value: object) -> bool:
    return value is None or value != value


def _is_key_type_compatible(key: object, df: DataFrame, name: str) -> bool:
    """Return whether the key's type can match the column's.

    Strings must never match numbers, although Spark would attempt an implicit cast.
    """
    return _is_missing(key) or isinstance(key, str) == (
        dict(df.dtypes)[name] == "string"
    )


@dataclass
class MapValues(Stage):
    """Replace values using a small dictionary per column.

    Replacements are applied simultaneously, and None or NaN may be a key. ``unmapped`` controls
    values with no matching key: "keep" retains them, casting the result to string if numeric and
    non-numeric types would mix; "null" sets them to null; "error" fails the job. Missing values
    never raise an error.
    """

    mappings: dict[str, dict]
    unmapped: str = "keep"

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice(self.unmapped, ("keep", "null", "error"), "MapValues: unmapped")
        if not isinstance(self.mappings, dict) or not all(
            isinstance(mapping, dict) for mapping in self.mappings.values()
        ):
            raise TypeError(
                "MapValues: expected a dict of replacements for each column"
            )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.mappings, "MapValues")
        return df.withColumns({name: self._mapped(df, name) for name in self.mappings})

    def _mapped(self, df: DataFrame, name: str) -> Column:
        value = nan_to_null(df, name)
        mapping = self.mappings[name]
        numeric_flags = {
            isinstance(new, Number) for new in mapping.values() if not _is_missing(new)
        }
        if self.unmapped == "keep":
            numeric_flags.add(is_numeric(df, name))

        def cast_if_mixed(result: Column) -> Column:
            return result.cast("string") if len(numeric_flags) > 1 else result

        default = cast_if_mixed(value) if self.unmapped == "keep" else F.lit(None)
        if self.unmapped == "error":
            message = F.concat(
                F.lit(f"MapValues: no key in {name!r} for "), value.cast("string")
            )
            default = F.when(value.isNotNull(), F.raise_error(message))
        cases = F.when(F.lit(False), None)
        for key, new in mapping.items():
            if _is_key_type_compatible(key, df, name):
                matches = value.isNull() if _is_missing(key) else value == key
                cases = cases.when(
                    matches, cast_if_mixed(F.lit(None if _is_missing(new) else new))
                )
        return cases.otherwise(default)


@dataclass
class AuditedMapValues(Learner):
    """``MapValues`` that warns of unmapped values and unused keys when it is fitted."""

    mappings: dict[str, dict]
    unmapped: str = "keep"

    def _fit(self, df: DataFrame) -> MapValues:
        stage = MapValues(self.mappings, self.unmapped)
        log_audit_findings(audit_mappings(df, self.mappings))
        return stage


@dataclass
class MapValuesByTable(Stage):
    """Replace a column's values using a (key, replacement) lookup table of any size.

    Keys must be unique. Unmapped values are left unchanged. ``flag`` names an optional boolean
    column that marks the replaced rows.
    """

    column: str
    dictionary: DataFrame
    flag: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.column], "MapValuesByTable")
        lookup_df = self.dictionary.toDF("_old", "_new")
        lookup_df = lookup_df.withColumns(
            {"_old": nan_to_null(lookup_df, "_old"), "_found": F.lit(True)}
        )
        keyed_df = df.withColumn("_old", nan_to_null(df, self.column))
        is_matched = F.col("_found").isNotNull()
        updates = {
            self.column: F.when(is_matched, F.col("_new")).otherwise(
                column(self.column)
            )
        }
        if self.flag:
            updates[self.flag] = is_matched
        joined_df = LookupTable.of(lookup_df, ["_old"]).attach(keyed_df)
        return joined_df.withColumns(updates).drop("_old", "_new", "_found")


def unpivot_column_values(
    df: DataFrame, columns: Collection[str], *id_columns: str
) -> DataFrame:
    """Unpivot the given columns into (column_name, item) rows, casting values to string."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            nan_to_null(df, name).cast("string").alias("item"),
        )
        for name in columns
    ]
    return df.select(F.inline(F.array(*entries)), *map(column, id_columns))


def build_key_table(
    spark: SparkSession, keys: Mapping[str, Keys], dtypes: Mapping[str, str]
) -> DataFrame:
    """Return one (column_name, item) row per key, formatted as a value of its column's type."""
    tables = []
    for name, source in keys.items():
        if not isinstance(source, DataFrame):
            key_rows = [(None if _is_missing(key) else str(key),) for key in source]
            source = create_local_dataframe(spark, key_rows, "key string")
        key = nan_to_null(source, source.columns[0])
        item = F.coalesce(key.try_cast(dtypes[name]).cast("string"), key.cast("string"))
        tables.append(
            source.select(F.lit(name).alias("column_name"), item.alias("item"))
        )
    return reduce(DataFrame.unionByName, tables)


def audit_mappings(df: DataFrame, keys: Mapping[str, Keys]) -> DataFrame:
    """Find the unused keys and unmapped values for each column.

    Returns (column_name, issue, item, n_rows). Values and keys are unioned and aggregated together,
    so all columns share one scan and no join is needed.
    """
    require_columns(df, keys, "audit_mappings")
    values_df = unpivot_column_values(df, keys).withColumn("is_key", F.lit(False))
    keys_df = build_key_table(df.sparkSession, keys, dict(df.dtypes))
    return (
        values_df.unionByName(keys_df.withColumn("is_key", F.lit(True)))
        .groupBy("column_name", "item")
        .agg(F.expr("count_if(NOT is_key) AS n_rows"), F.expr("any(is_key) AS is_key"))
        .filter("n_rows = 0 OR NOT is_key")
        .selectExpr(
            "column_name",
            "if(is_key, 'unused_key', 'unmapped_value') AS issue",
            "item",
            "n_rows",
        )
    )


def log_audit_findings(findings: DataFrame) -> int:
    """Log the top audit findings and the total count, and return that count."""
    sorted_df = findings.orderBy(
        F.desc("issue"), F.desc("n_rows"), "column_name", "item"
    )
    top_findings = [
        tuple(finding) for finding in sorted_df.limit(MAX_LOGGED_FINDINGS).collect()
    ]
    n_findings = (
        findings.count()
        if len(top_findings) == MAX_LOGGED_FINDINGS
        else len(top_findings)
    )
    if top_findings:
        log.warning(
            "mappings do not fit the data in %d cases, among them %s",
            n_findings,
            top_findings,
        )
    return n_findings
