"""Queries that train classifiers on the numeric dataset and explain their predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.base import Classifier
from foldwise.models.boosting import Boosting
from foldwise.models.linear import C_GRID, Logistic, LogisticCV, SingleClassError
from foldwise.models.network import Network
from foldwise.models.svm import SupportVectors
from foldwise.models.tree import DecisionTree
from foldwise.models.voting import NearestNeighbors
from foldwise.operators import metrics
from foldwise.operators.explaining import Explainer
from foldwise.plans.outputs import job_outputs
from foldwise.plans.reports import report_thresholds, train_and_report
from foldwise.queries import sql_parts as sql
from foldwise.session import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    new_scratch_path,
)
from foldwise.sources.tables import MATRIX_COLUMNS, MATRIX_FEATURES, read_table
from foldwise.tuning.comparing import leaderboard

_VOTE_COLUMNS = ["row_id", "neighbor_ids", "score", "prediction"]
_SCORE_COLUMNS = ["row_id", "label", "score", "prediction"]


def _read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_train")


def _read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_test")


def _scored(spark: SparkSession, folder: str, classifier: Classifier) -> DataFrame:
    return classifier.fit(_read_train(spark, folder)).transform(
        _read_test(spark, folder)
    )


def _neighbors_sql(k: int, p: int) -> str:
    return sql.neighbors("matrix_test", "matrix_train", "row_id", MATRIX_FEATURES, k, p)


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every test row by majority vote of its five nearest training rows."""
    return _scored(spark, folder, NearestNeighbors(*MATRIX_COLUMNS)).select(
        *_VOTE_COLUMNS
    )


KNN_CLASSIFY_SQL = f"""
SELECT q.row_id AS row_id, list(d.row_id ORDER BY nearness) AS neighbor_ids, avg(d.label) AS score,
    (score > 0.5)::INT AS prediction
FROM {_neighbors_sql(5, 2)} GROUP BY 1"""


def approx_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every test row by its five approximate nearest neighbors in the training set."""
    return _scored(
        spark, folder, NearestNeighbors(*MATRIX_COLUMNS, exact=False)
    ).select(*_VOTE_COLUMNS)


def knn_distance_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Score each test row by 15 neighbors, weighted by inverse Manhattan or Euclidean distance."""
    classifier = NearestNeighbors(*MATRIX_COLUMNS, k=15, weights="distance")
    model = classifier.fit(_read_train(spark, folder))
    test = _read_test(spark, folder)

    def score_test_set(p: int) -> DataFrame:
        return (
            replace(model, p=p)
            .transform(test)
            .selectExpr("row_id", f"{p} AS p", "score")
        )

    return score_test_set(1).union(score_test_set(2))


KNN_DISTANCE_WEIGHTED_SQL = f"""
SELECT q.row_id AS row_id, p, coalesce(avg(d.label) FILTER (s = 0),
    sum(d.label / pow(s, 1 / p)) / sum(1 / pow(s, 1 / p))) AS score
FROM (SELECT *, 1 AS p FROM {_neighbors_sql(15, 1)} UNION ALL SELECT *, 2 FROM {_neighbors_sql(15, 2)})
GROUP BY 1, 2"""


def logistic_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy of ten regularization strengths on each of five folds."""
    return LogisticCV(*MATRIX_COLUMNS).validate(_read_train(spark, folder)).table(spark)


def logistic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients for ten regularization strengths; null if only one class occurs."""
    try:
        candidates = [{"c": c} for c in C_GRID]
        models = Logistic(*MATRIX_COLUMNS).fit_each(
            _read_train(spark, folder), candidates
        )
        coefficients = [model.terms for model in models]
    except SingleClassError:
        coefficients = [dict.fromkeys([*MATRIX_FEATURES, "intercept"])] * len(C_GRID)
    rows = [
        (c_no, term, c, 1 / c, weight)
        for c_no, (c, terms) in enumerate(zip(C_GRID, coefficients), start=1)
        for term, weight in terms.items()
    ]
    schema = "c_no int, term string, c double, penalty double, weight double"
    return create_local_dataframe(spark, rows, schema)


def _with_int_node_numbers(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("node_no", F.col("node_no").cast("int"))


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a decision tree with the entropy criterion and maximum depth 3, and return its nodes."""
    tree = DecisionTree(*MATRIX_COLUMNS, criterion="entropy", max_depth=3)
    return _with_int_node_numbers(
        tree.fit(_read_train(spark, folder)).nodes_table(spark)
    )


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Score every test row with 100 untuned gradient-boosted trees."""
    return _scored(spark, folder, Boosting(*MATRIX_COLUMNS)).select(*_SCORE_COLUMNS)


def boosted_regularized(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten boosted trees with L1 and L2 leaf regularization, and return their nodes."""
    boosting = Boosting(
        *MATRIX_COLUMNS,
        n_estimators=10,
        max_depth=4,
        learning_rate=0.1,
        reg_alpha=1,
        reg_lambda=10,
    )
    return _with_int_node_numbers(
        boosting.fit(_read_train(spark, folder)).nodes_table(spark)
    )


def boosted_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a boosted linear classifier and return its coefficients and training log loss."""
    train = _read_train(spark, folder)
    model = Boosting(*MATRIX_COLUMNS, booster="gblinear", learning_rate=0.8).fit(train)
    n_rows, loss = metrics.log_loss(model.transform(train)).first()
    rows = [(*term, n_rows, loss) for term in model.terms.items()]
    return create_local_dataframe(
        spark, rows, "term string, weight double, n_rows bigint, log_loss double"
    )


def boosted_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Score every test row with a 30-tree DART model trained with a 10% dropout rate."""
    dart = Boosting(
        *MATRIX_COLUMNS, n_estimators=30, max_depth=4, booster="dart", drop_rate=0.1
    )
    return _scored(spark, folder, dart).select(*_SCORE_COLUMNS)


def svm_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin and probability of an RBF-kernel SVM for every test row."""
    scored = _scored(spark, folder, SupportVectors(*MATRIX_COLUMNS))
    scored = materialize(
        scored.select("row_id", "label", "margin", "score", "prediction")
    )
    report_thresholds(
        scored.withColumn("model_name", F.lit("svm")), new_scratch_path(spark, "svm")
    )
    return scored


def network_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the default neural network, and return its learning curve."""
    with job_outputs(spark, new_scratch_path(spark, "network")) as outputs:
        model = outputs.keep(
            "model", Network(*MATRIX_COLUMNS).fit(_read_train(spark, folder))
        )
    return model.history(spark)


def auc_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three logistic and two k-NN classifiers, and rank them by ascending test AUC."""
    train = _read_train(spark, folder)
    c_values = {
        "logistic_strong": 0.0001,
        "logistic_medium": 1.0,
        "logistic_weak": 10_000.0,
    }
    families = [
        (Logistic(*MATRIX_COLUMNS), {name: {"c": c} for name, c in c_values.items()}),
        (
            NearestNeighbors(*MATRIX_COLUMNS),
            {"knn_5": {"k": 5}, "knn_15": {"k": 15, "p": 1}},
        ),
    ]

    def fit_family(family: tuple[Classifier, dict]) -> dict:
        classifier, candidates = family
        return dict(
            zip(candidates, classifier.fit_each(train, list(candidates.values())))
        )

    logistic_models, knn_models = run_concurrently(spark, fit_family, families)
    return leaderboard(logistic_models | knn_models, _read_test(spark, folder), "label")


def model_threshold_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Train four kinds of classifier and write a threshold table for each."""
    classifiers = {
        "logreg": Logistic(*MATRIX_COLUMNS, c=10_000.0),
        "knn": NearestNeighbors(*MATRIX_COLUMNS),
        "boost": Boosting(*MATRIX_COLUMNS),
        "network": Network(*MATRIX_COLUMNS),
    }
    output = new_scratch_path(spark, "thresholds")
    return train_and_report(
        classifiers, _read_train(spark, folder), _read_test(spark, folder), output
    )


def explainer_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an explainer, and return the quartile bins it samples from."""
    with job_outputs(spark, new_scratch_path(spark, "explainer")) as outputs:
        explainer = outputs.keep(
            "explainer", Explainer.fit(_read_train(spark, folder), MATRIX_FEATURES)
        )
    return explainer.bins_table(spark)


EXPLAINER_FIT_SQL = f"""
WITH cells AS (UNPIVOT matrix_train ON f1, f2, f3, f4, f5, f6 INTO NAME feature VALUE value),
features AS (SELECT feature, list_sort(list_distinct({sql.quartiles("value")})) AS cuts,
    min(value) AS lowest, max(value) AS highest, count(*) AS n FROM cells GROUP BY feature),
binned AS (SELECT *, len([cut FOR cut IN cuts IF cut < value])::INT AS bin_no,
    [lowest] || cuts || [highest] AS edges FROM cells JOIN features USING (feature))
SELECT feature, bin_no, edges[bin_no + 1] AS lower_edge, edges[bin_no + 2] AS upper_edge,
    count(*) AS n_rows, count(*) / min(n) AS frequency, avg(value) AS mean, stddev_pop(value) AS std
FROM binned GROUP BY ALL"""


def explain_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explain the logistic regression prediction for every test row in ``explain_requests``."""
    train = _read_train(spark, folder)
    requested_ids = (
        read_table(spark, folder, "explain_requests").select("row_id").distinct()
    )
    requested_rows = _read_test(spark, folder).join(requested_ids, "row_id")
    model = Logistic(*MATRIX_COLUMNS).fit(train)
    explanations = Explainer.fit(train, MATRIX_FEATURES).explain(
        requested_rows, model, "row_id"
    )
    return explanations.drop("feature_value", "bin_no", "condition")
