"""Tests for studies on custom labels and tables, including features generated by fitted stages."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldwise import cli
from foldwise.models.linear import Logistic
from foldwise.operators.one_hot import OneHot
from foldwise.plans import preparation, scoring, studies
from foldwise.plans.outputs import read_report
from foldwise.queries import jobs
from foldwise.session import create_local_dataframe
from foldwise.sources.published import latest
from foldwise.sources.tables import read_table
from tests import brute_force
from tests.helpers import read_pandas, collect_rows, run_sql, to_pandas, to_spark


def _make_logistic(columns):
    return Logistic(*columns)


def _make_tickets(n_rows: int) -> pd.DataFrame:
    """Generate tickets labeled 1 when the class is uppercase "C3", with 5% label noise."""
    rng = np.random.default_rng(0)
    classes = rng.choice(["C3", "c3", "a.b `c`"], n_rows)
    label = (classes == "C3") ^ (rng.random(n_rows) < 0.05)
    columns = {
        "Ticket No": range(n_rows),
        "Class": classes,
        "Paid": rng.normal(size=n_rows),
    }
    return pd.DataFrame({**columns, "Came Back": label.astype(int)})


def test_passenger_files_support_custom_label_name(spark, folder, tmp_path):
    lines = read_table(spark, folder, "passenger_lines")
    lines = lines.selectExpr(
        "* EXCEPT (line_text)", "replace(line_text, 'Survived', 'Rescued')"
    )
    source = lines.toDF("line_id", "file_name", "line_text")
    result = studies.train_and_evaluate(
        spark, source, str(tmp_path), _make_logistic, label="rescued"
    )
    assert result.figures["auc"] > 0.7 and "rescued" in result.scored.columns


def test_set_up_accepts_feature_as_label_and_writes_full_audit(spark, folder, tmp_path):
    pdf = read_pandas(folder, "passengers")
    pdf.loc[:99, "gender"] = [f"unknown {i}" for i in range(100)]
    recipe = replace(preparation.PASSENGERS, label="married")
    prepared_df = preparation.set_up(spark, to_spark(spark, pdf), str(tmp_path), recipe)
    assert prepared_df.columns[-3:] == ["fare", "survived", "married"]
    assert prepared_df.dropna().count() == pdf.married.isin([0, 1]).sum()
    audit_df = spark.read.parquet(f"{latest(spark, str(tmp_path))}/mapping_audit")
    assert (
        audit_df.count() == read_report(spark, str(tmp_path))["n_audit_findings"] > 60
    )


def test_study_and_reloaded_model_use_one_hot_features(spark, tmp_path):
    pdf = _make_tickets(600)
    source = f"{tmp_path}/tickets.csv"
    output = f"{tmp_path}/study"
    pdf.to_csv(source, index=False)
    id_and_label = "Ticket No", "Came Back"
    stages = [("encode", OneHot("Class"))]
    result = studies.train_on_custom_table(
        spark, source, output, *id_and_label, stages, _make_logistic
    )
    assert list(result.model.features) == [
        "Paid",
        "Class_C3",
        "Class_a.b `c`",
        "Class_c3",
    ]
    assert result.figures["auc"] > 0.85
    rescored_df = scoring.load_model(spark, output).transform(to_spark(spark, pdf))
    scores = dict(collect_rows(rescored_df.select("Ticket No", "score")))
    assert all(scores[row["Ticket No"]] == row.score for row in result.scored.collect())
    assert spark.conf.get("spark.sql.caseSensitive") == "false"

    with pytest.raises(TypeError, match=r"\['Class'\] are not numeric"):
        studies.train_on_custom_table(
            spark, source, output, *id_and_label, [], _make_logistic
        )
    with pytest.raises(ValueError, match=r"unknown columns \['Left'\]"):
        studies.train_on_custom_table(
            spark, source, output, "Ticket No", "Left", stages, _make_logistic
        )


def test_cli_trains_on_custom_table(spark, tmp_path):
    pdf = _make_tickets(400).drop(columns="Ticket No")
    pdf.loc[:9, "Paid"] = None
    pdf.to_csv(tmp_path / "tickets.csv", index=False)
    path_args = [f"--source={tmp_path}/tickets.csv", f"--output={tmp_path}/study"]
    cli.main(["train-logistic", *path_args, "--recipe=any", "--label=Came Back"])
    assert read_report(spark, f"{tmp_path}/study")["test"]["auc"] > 0.85


def test_publishes_one_hot_columns_differing_only_by_case(spark, tmp_path, configure):
    df = create_local_dataframe(
        spark, [(1, "C3"), (2, "c3"), (3, None)], "id int, kind string"
    )
    preparation.publish_encoded(df, OneHot("kind"), str(tmp_path))
    configure("spark.sql.caseSensitive", "true")
    published_df = spark.read.parquet(f"{latest(spark, str(tmp_path))}/encoded")
    assert published_df.columns == ["id", "kind_C3", "kind_c3"]
    assert collect_rows(published_df, "id") == [(1, 1, 0), (2, 0, 1), (3, 0, 0)]
    sparse_df = OneHot("kind", sparse=True, max_columns=1).fit_transform(df)
    assert collect_rows(sparse_df, "id") == [
        (1, 0, "kind_C3"),
        (2, 1, "kind_c3"),
        (3, None, None),
    ]


def test_provider_weights_match_reference_solution(spark, folder):
    customers = run_sql(folder, jobs.CUSTOMERS_WITH_RAW_PROVIDERS_SQL).to_pandas()
    providers = sorted(customers.isp[customers.side == "train"].dropna().unique())
    indicators = pd.DataFrame(
        {f"isp_{name}": customers.isp == name for name in providers}
    )
    x = customers[["os", "experience_level", "gender", "age", "time_spent"]].join(
        indicators * 1.0
    )
    is_train = customers.side == "train"
    weights = brute_force.logistic_weights(x[is_train], customers.rating[is_train], 1.0)
    auc = brute_force.auc(
        customers.rating[~is_train], brute_force.logistic_scores(x[~is_train], weights)
    )

    actual = to_pandas(jobs.one_hot_study_job(spark, folder), "term").set_index("term")
    np.testing.assert_allclose(actual.weight[[*x, "intercept"]], weights, atol=1e-7)
    assert len(actual) == len(weights) and actual.test_auc.iloc[0] == pytest.approx(
        auc, abs=1e-4
    )
    counts = indicators[is_train].sum().reindex(actual.index, fill_value=is_train.sum())
    assert list(actual.n_rows) == list(counts)
