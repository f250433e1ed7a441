"""Tests for queries on small tables with hand-computed expected results."""

import math

import pytest
from pyspark.sql.types import StructType

from foldwise.queries import csv_data, evaluation, lines, measures, splitting
from foldwise.session import create_local_dataframe
from foldwise.sources.tables import SCHEMAS, table_path
from tests.helpers import collect_rows


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes a table and returns the folder. Omitted columns read as null."""

    def write_table(name: str, columns: str, rows) -> str:
        schema = StructType(
            [StructType.fromDDL(SCHEMAS[name])[column] for column in columns.split()]
        )
        create_local_dataframe(spark, rows, schema.toDDL()).write.parquet(
            table_path(str(tmp_path), name)
        )
        return str(tmp_path)

    return write_table


def _approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_apply_threshold_at_boundaries(spark, given):
    scores = [(1, 0.5), (1, 0.5), (2, 0.2), (3, 7.0), (4, math.nan)]
    result_df = evaluation.apply_threshold(
        spark, given("model_scores", "score_id score", scores)
    )
    predictions = [row[1:] for row in collect_rows(result_df, "score_id")]
    assert predictions == [(0, 1, 1), (0, 0, 0), (1, 1, 1), (None, None, None)]


def test_accuracy_against_outcomes(spark, given):
    given("passengers", "passenger_id survived", [(1, 1), (2, 0), (3, 9)])
    scores = [(1, "m", 1, 0.3), (1, "m", 1, 0.3), (2, "m", 2, 0.2), (3, "m", 1, 0.9)]
    skipped_scores = [(4, "m", 3, 0.9), (5, "m", None, 0.9), (6, "n", 1, None)]
    folder = given(
        "model_scores",
        "score_id model_name passenger_id score",
        scores + skipped_scores,
    )
    actual = collect_rows(
        evaluation.accuracy_against_outcomes(spark, folder), "model_name", "threshold"
    )
    assert actual[:3] == [
        ("m", 0.2, 3, 2, 1),
        ("m", 0.5, 3, 2, 2 / 3),
        ("n", 0.2, 0, 1, None),
    ]


def test_scorecard(spark, given):
    # Model b has four positive-negative pairs: three are ranked correctly and one is tied.
    scores = [
        ("b", 0, 0.12),
        ("b", 0, 0.42),
        ("b", 1, 0.42),
        ("b", 1, 0.8),
        ("a", 1, 0.3),
    ]
    rows = [(score_id, *score) for score_id, score in enumerate(scores)]
    folder = given("model_scores", "score_id model_name label score", rows + rows[:1])
    assert collect_rows(evaluation.model_scorecard(spark, folder), "place") == [
        ("b", 4, 0.875, 0.8, 0.15, 0.75, 0.15, 1),
        ("a", 1, None, 1, 0, 1, 0, 2),
    ]


def test_regression_metrics(spark, given):
    # The linear model predicts 0.05, 1.05 and 2.05, so the residuals are 2, 0 and -2.
    points = [(0.0, 2.05), (2.0, 1.05), (4.0, 0.05), (math.inf, 1.0), (1.0, None)]
    result_df = lines.regression_metrics(
        spark, given("regression_points", "x y", points)
    )
    assert collect_rows(result_df) == _approx_rows((3, 8 / 3, 1 - 8 / 2))


def test_clip_bounds(spark, given):
    # The ages have quartiles 2 and 4, mean 4 and variance 12.5.
    rows = [
        (1.0, 5.0),
        (2.0, None),
        (3.0, None),
        (4.0, None),
        (10.0, None),
        (math.nan, None),
    ]
    result_df = measures.clip_bounds(spark, given("passengers", "age fare", rows))
    assert collect_rows(result_df, "column_name", "rule") == _approx_rows(
        ("age", "inner", 5, -1, 7, 0, 1),
        ("age", "outer", 5, -4, 10, 0, 0),
        ("age", "sigma3", 5, 4 - 3 * 12.5**0.5, 4 + 3 * 12.5**0.5, 0, 0),
        ("fare", "inner", 1, 5, 5, 0, 0),
        ("fare", "outer", 1, 5, 5, 0, 0),
        ("fare", "sigma3", 1, None, None, 0, 0),
    )


def test_type_inference(spark, given):
    csv_lines = ['a,b,"c,d",e\r', '1,2,.5,""', "", "-7,NA,1e3,x", "too,short"]
    folder = given(
        "passenger_lines",
        "line_id file_name line_text",
        zip(range(5), "fffff", csv_lines),
    )
    assert collect_rows(
        csv_data.csv_type_inference(spark, folder).drop("file_name"), "column_no"
    ) == [
        (1, "a", "bigint", 2, 0),
        (2, "b", "double", 1, 1),
        (3, "c,d", "double", 2, 0),
        (4, "e", "string", 1, 1),
    ]


def test_tail_holdout(spark, given):
    rows = [(10 * i, i % 2) for i in range(252, 0, -1)] + [(9999, None)]
    result_df = splitting.tail_holdout(
        spark, given("passengers", "passenger_id survived", rows)
    )
    assert sorted(collect_rows(result_df.filter("side = 'tune'"))) == [
        (10, 1, "tune"),
        (20, 0, "tune"),
    ]
    assert result_df.count() == 252


def test_target_encoding_of_unique_ports_leaks_label(spark, given):
    rows = [(i, f"port {i}", i % 2) for i in range(20)]
    folder = given("passengers", "passenger_id joined survived", rows)
    actual = collect_rows(splitting.cross_validate_encoding(spark, folder), "fold_no")
    assert actual == [(fold_no, 4, 1, 0.5) for fold_no in range(5)]


def test_port_rate_baseline(spark, given):
    # Each port has 20 training rows, so its rate is smoothed halfway toward 0.5: 0.25 and 0.75.
    rows = [(i, "AB"[i % 2], i % 2) for i in range(50)]
    folder = given("passengers", "passenger_id joined survived", rows)
    actual = [
        row[1:]
        for row in collect_rows(
            splitting.port_rate_baseline(spark, folder), "threshold"
        )
    ]
    all_positive_metrics = (10, 5, 5, 0.5, 1, 0.67, 0.5)
    perfect_metrics = (10, 5, 0, 1, 1, 1, 1)
    assert (
        actual
        == [all_positive_metrics] * 6
        + [perfect_metrics] * 10
        + [(10, 0, 0, 0, 0, 0, 0.5)] * 5
    )
