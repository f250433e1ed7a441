"""Test helpers for building, reading and comparing tables."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.tables import SCHEMAS, table_path

XOR_COLUMNS = ["a", "b", "noise"], "label", "id"


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def collect_column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def to_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def read_pandas(folder: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(table_path(folder, name))
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = table_path(folder, name)
            conn.read_parquet(f"{path}/*" if os.path.isdir(path) else path).create_view(
                name
            )
        return pa.table(conn.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and other is not None:
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if "double" not in str(f.type) or f.name == "threshold"
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: [repr(row[key]) for key in sort_keys]
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert _values_equal(
            list(left.values()), list(right.values())
        ), f"{left} != {right}"


def make_xor_data(n_rows: int, seed: int, flip_prob: float = 0.05) -> pd.DataFrame:
    """Generate data that is not linearly separable, labelled by whether a and b differ in sign."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 3)).round(2), columns=XOR_COLUMNS[0])
    labels = (pdf.a * pdf.b < 0) ^ (rng.random(n_rows) < flip_prob)
    return pdf.assign(label=labels.astype("int32"), id=np.arange(n_rows) * 7 - 50)
