"""Tests for the output, input validation and persistence of preprocessing stages."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from foldwise.operators.columns import (
    DropColumns,
    RenameColumns,
    assemble_features,
    first_of_duplicates,
)
from foldwise.operators.imputing import KnnImputer
from foldwise.operators.mapping import (
    AuditedMapValues,
    MapValues,
    MapValuesByTable,
    audit_mappings,
)
from foldwise.operators.one_hot import OneHot
from foldwise.operators.scaling import (
    ClipAndScale,
    ClipModel,
    RobustScale,
    SigmaClip,
    TukeyClip,
)
from foldwise.operators.stages import Chain, FittedChain, FunctionStage
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.session import create_local_dataframe
from tests.helpers import collect_rows, collect_column


@pytest.fixture
def series(spark):
    """Return a factory for DataFrames with an ID and a column whose name has a space and a dot."""
    return lambda dtype, *values: create_local_dataframe(
        spark, enumerate(values), f"id int, `a. b` {dtype}"
    )


@pytest.fixture
def mixed(spark):
    rows = [
        (n, "pq"[n % 2], None if n == 3 else n * n, n * 1.5, n % 3 % 2)
        for n in range(9)
    ]
    return create_local_dataframe(
        spark, rows, "id int, `the kind` string, `a. b` double, c double, label int"
    )


def doubled(frame):
    return frame.withColumn("c", 2 * F.col("c"))


def test_rename_columns_swaps_names(series):
    assert RenameColumns({"id": "a. b", "a. b": "id"}).transform(
        series("int", 5)
    ).columns == [
        "a. b",
        "id",
    ]


def test_error_lists_all_unknown_columns(series):
    for stage in (RenameColumns({"x": "y", "ID": "z"}), DropColumns(["x", "ID"])):
        with pytest.raises(ValueError, match=r"\['x', 'ID'\]"):
            stage.transform(series("int", 1))


@pytest.mark.parametrize(
    "learner",
    [
        SigmaClip,
        TukeyClip,
        RobustScale,
        ClipAndScale,
        lambda name: KnnImputer([name], "id"),
    ],
)
def test_numeric_estimators_report_invalid_column(series, learner):
    with pytest.raises(TypeError, match="a. b"):
        learner("a. b").fit(series("string", "x"))
    with pytest.raises(ValueError, match="absent"):
        learner("absent").fit(series("string", "x"))


@pytest.mark.parametrize(
    ("build", "error"),
    [
        (lambda: TukeyClip("x", "middle"), ValueError),
        (lambda: MapValues({"x": [1]}), TypeError),
        (lambda: MapValues({"x": {}}, unmapped="drop"), ValueError),
        (lambda: RenameColumns([("a", "b")]), TypeError),
        (
            lambda: Chain([("same", DropColumns("a")), ("same", DropColumns("b"))]),
            ValueError,
        ),
    ],
)
def test_constructors_reject_invalid_params(build, error):
    with pytest.raises(error):
        build()


def test_assemble_features_rejects_string_columns(mixed):
    with pytest.raises(TypeError, match="the kind"):
        assemble_features(mixed, ["c", "the kind"])


def test_deduplication_is_idempotent(series):
    deduped_once = first_of_duplicates(series("double", 1.0, math.nan, 1.0, None), "id")
    deduped_twice = first_of_duplicates(deduped_once, "id")
    assert (
        collect_rows(deduped_once, "id")
        == collect_rows(deduped_twice, "id")
        == [(0, 1), (1, None)]
    )


@pytest.mark.parametrize(
    ("kind", "values", "mapping", "unmapped", "expected"),
    [
        ("int", [1, 2, 3], {1: 2, 2: 3}, "keep", [2, 3, 3]),
        ("string", ["a", "b", None], {"a": 0}, "keep", ["0", "b", None]),
        ("string", ["a", "b", None], {"a": 0, 7: 1}, "null", [0, None, None]),
        ("string", ["a", None], {"a": 0}, "error", [0, None]),
        ("double", [math.nan, None, 1.0], {math.nan: 5, 1: None}, "keep", [5, 5, None]),
    ],
)
def test_mapping_replaces_values_simultaneously(
    series, kind, values, mapping, unmapped, expected
):
    mapped_df = MapValues({"a. b": mapping}, unmapped).transform(series(kind, *values))
    assert collect_column(mapped_df, "a. b") == expected


def test_strict_mapping_fails_on_unmapped_value(series):
    with pytest.raises(PySparkException, match="no key in 'a. b' for b"):
        MapValues({"a. b": {"a": 0}}, "error").transform(
            series("string", "a", "b")
        ).collect()


def test_audit_reports_and_logs_unmapped_values_and_unused_keys(series, caplog):
    df = series("string", "a", "b", None)
    mappings = {"a. b": {"a": 0, "c": 1}}
    assert collect_rows(audit_mappings(df, mappings).drop("column_name"), "item") == [
        ("unmapped_value", None, 1),
        ("unmapped_value", "b", 1),
        ("unused_key", "c", 0),
    ]
    AuditedMapValues(mappings).fit(df)
    assert "unused_key" in caplog.text and "unmapped_value" in caplog.text


def test_audit_matches_integer_keys_to_float_values(series):
    assert audit_mappings(
        series("double", 1.0, math.nan), {"a. b": [1, None]}
    ).isEmpty()


def test_one_hot_appends_case_sensitive_columns(series):
    encoded_df = OneHot("a. b").fit_transform(series("string", "b", "B", None))
    assert encoded_df.columns == ["id", "a. b_B", "a. b_b"]
    assert collect_rows(encoded_df, "id") == [(0, 0, 1), (1, 1, 0), (2, 0, 0)]


def test_one_hot_encodes_dropped_and_unseen_categories_as_zeros(series):
    model = OneHot("a. b", with_missing=True, drop_first=True).fit(series("int", 10, 9))
    encoded_df = model.transform(series("int", 10, 9, None, 11))
    assert encoded_df.columns == ["id", "a. b_10", "a. b_nan"]
    assert collect_rows(encoded_df, "id") == [
        (0, 1, 0),
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_sigma_clip(series):
    df = series("int", *[0] * 15, 16)
    assert SigmaClip("a. b").fit(df).bounds["a. b"] == pytest.approx((-11, 13))
    unbounded_model = SigmaClip("a. b").fit(series("int", 1))
    assert collect_column(unbounded_model.transform(df), "a. b")[-1] == 16


def test_tukey_clip_and_robust_scale(series):
    df = series("double", 1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, math.inf)
    assert TukeyClip("a. b", "inner").fit(df).bounds["a. b"] == (-1.5, 8.5)
    assert collect_column(TukeyClip("a. b").fit_transform(df), "a. b")[4:] == [
        5,
        12.25,
        None,
        None,
    ]
    scaled = collect_column(RobustScale("a. b").fit_transform(df), "a. b")
    assert scaled == pytest.approx([-1, -0.6, -0.2, 0.2, 0.6, 38.6, None, None])


def test_clip_and_scale_matches_chained_stages_when_clipping_shifts_quartile(series):
    df = series("double", 1.0, 2.0, 3.0, 1000.0)
    chained = Chain(
        [("clip", TukeyClip("a. b", "inner")), ("scale", RobustScale("a. b"))]
    ).fit(df)
    fused = ClipAndScale("a. b", "inner").fit(df)
    assert (
        fused["scale"].scales
        == chained["scale"].scales
        != RobustScale("a. b").fit(df).scales
    )


def test_scaling_constant_column_warns_and_returns_nulls(series, caplog):
    assert collect_column(
        RobustScale("a. b").fit_transform(series("int", 4, 4)), "a. b"
    ) == [None, None]
    assert "interquartile range" in caplog.text


def test_target_encoding(spark, either_join):
    train_df = create_local_dataframe(
        spark, zip("aaabb", [1, 1, 0, 0, 0]), "kind string, label int"
    )
    test_df = create_local_dataframe(
        spark, enumerate(["a", "b", "c", None]), "id int, kind string"
    )
    encoded = collect_column(
        TargetEncoder("kind", "label").fit(train_df).transform(test_df), "kind"
    )
    assert encoded == pytest.approx([0.441191, 0.343260, None, None], abs=1e-6)


def test_chain_error_identifies_failing_step(mixed):
    with pytest.raises(ValueError, match="step 'scale': RobustScale: unknown columns"):
        Chain([("drop", DropColumns("c")), ("scale", RobustScale("c"))]).fit(mixed)


def _make_all_stage_types(spark):
    lookup_df = create_local_dataframe(spark, [("p", "r")], "old string, new string")
    return [
        ("rename", RenameColumns({"label": "outcome"})),
        ("function", FunctionStage(doubled)),
        ("table", MapValuesByTable("the kind", lookup_df)),
        ("encode", TargetEncoder("the kind", "outcome")),
        ("map", MapValues({"outcome": {0: 5, None: 6}})),
        ("one_hot", OneHot("outcome")),
        ("clip", SigmaClip("c")),
        ("scale", ClipAndScale(["a. b", "c"])),
        ("impute", KnnImputer(["a. b", "c"], "id", k=2)),
        ("mllib", SQLTransformer(statement="SELECT *, c + 1 AS d FROM __THIS__")),
    ]


def test_chain_save_load_round_trip(spark, mixed, tmp_path):
    fitted = Chain(_make_all_stage_types(spark)).fit(mixed)
    fitted.save(str(tmp_path / "chain"))
    loaded = FittedChain.load(str(tmp_path / "chain"))
    assert collect_rows(loaded.transform(mixed), "id") == collect_rows(
        fitted.transform(mixed), "id"
    )
    with pytest.raises(TypeError, match="holds a FittedChain"):
        ClipModel.load(str(tmp_path / "chain"))


def test_stages_fit_and_save_in_mllib_pipeline(mixed, tmp_path):
    fitted = Pipeline(stages=[TargetEncoder("the kind", "label"), SigmaClip("c")]).fit(
        mixed
    )
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert collect_rows(loaded.transform(mixed), "id") == collect_rows(
        fitted.transform(mixed), "id"
    )


def test_lambda_stage_cannot_be_saved(spark, tmp_path):
    with pytest.raises(TypeError, match="top level"):
        FunctionStage(lambda frame: frame).save(str(tmp_path / "stage"))
