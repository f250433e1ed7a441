"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from foldwise import session
from foldwise.operators import neighbors
from foldwise.queries import encoding, evaluation, jobs, lines, measures, splitting
from tests.helpers import executed_plans, get_physical_plan


def test_metric_uses_column_pruning_and_predicate_pushdown(spark, folder, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(evaluation.log_loss(spark, folder))
    assert "ReadSchema: struct<model_name:string,label:int,score:double>" in plan
    assert re.search(r"PushedFilters: \[.*In\(label.*LessThan\(score", plan)
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        encoding.map_values,
        encoding.map_values_by_table,
        measures.robust_scale,
        measures.custom_stage_chain,
        splitting.stratified_split,
        splitting.tail_holdout,
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, folder, query):
    assert not re.search(r"\bExchange", get_physical_plan(query(spark, folder)))


@pytest.mark.parametrize(
    "query",
    [evaluation.roc_auc, lines.gd_mini_batch, splitting.stratified_folds],
)
def test_ordered_queries_avoid_single_partition_sorts(spark, folder, query):
    with executed_plans(spark) as plans:
        result = query(spark, folder)
        result.toArrow()
    assert "SinglePartition" not in get_physical_plan(result)
    # Intermediate queries may use a single partition only to aggregate partial counts.
    assert not re.search(
        r"Sort \(\d+\)\n.*Exchange SinglePartition",
        _annotate_exchange_partitioning(plans),
    )


def _annotate_exchange_partitioning(plans: list[str]) -> str:
    """Concatenate formatted plans, replacing each Exchange node ID with its partitioning scheme."""
    annotated_plans = []
    for plan in plans:
        partitioning_by_id = dict(
            re.findall(r"\((\d+)\) Exchange\n.*\nArguments: (\w+)", plan)
        )
        annotated_plans.append(
            re.sub(
                r"\bExchange \((\d+)\)",
                lambda m: f"Exchange {partitioning_by_id[m[1]]}",
                plan,
            )
        )
    return "".join(annotated_plans)


def test_preparation_scans_raw_table_three_times(spark, folder):
    with executed_plans(spark) as plans:
        jobs.passenger_setup(spark, folder).toArrow()
    assert sum("passengers.parquet" in plan for plan in plans) == 3


def test_duplicate_points_are_limited_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "materialize", lambda df: df)
    points = spark.range(1000).selectExpr("id", "array(double(id % 2)) AS vector")
    index = neighbors.NeighborIndex.build(points, k=3, n_features=1)
    assert index.n_points == 6
    assert re.search(
        r"Exchange .*WindowGroupLimit .*Partial",
        get_physical_plan(index.points),
        re.DOTALL,
    )


def test_shuffle_partitions_scale_with_score_log_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "SHUFFLED_ROWS_PER_TASK", 10)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    n_tasks = 3 * session.get_parallelism(spark)
    score_exprs = (
        "id AS score_id",
        "'m' AS model_name",
        "id % 2 AS passenger_id",
        "0.9D AS score",
    )
    spark.range(10 * n_tasks).selectExpr(*score_exprs).write.parquet(
        f"{tmp_path}/model_scores.parquet"
    )
    outcomes = spark.range(2).selectExpr("id AS passenger_id", "int(id) AS survived")
    outcomes.write.parquet(f"{tmp_path}/passengers.parquet")
    with executed_plans(spark) as plans:
        metrics = evaluation.accuracy_against_outcomes(spark, str(tmp_path)).collect()
    assert [(row.n_judged, row.accuracy) for row in metrics] == [
        (10 * n_tasks, 0.5)
    ] * 2
    assert re.search(rf"hashpartitioning\(score_id.*, {n_tasks}\)", "".join(plans))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
