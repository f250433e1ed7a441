"""Studies: preprocess a raw table, train on the training set, and evaluate on the test set.

Every study takes a source (CSV or Parquet), an output folder and a recipe. It writes the
preprocessed rows, ``model`` (the preprocessing and classifier pipeline), ``thresholds`` as CSV and
``report.json``, and returns its main table. Test rows are scored by the reloaded copy of the model.
"""

import dataclasses
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import column, decide, double
from foldwise.models.base import Settings
from foldwise.models.boosting import Boosting
from foldwise.models.forest import RandomForest
from foldwise.models.linear import Logistic, LogisticCV
from foldwise.models.network import Network
from foldwise.operators import metrics
from foldwise.operators.descent import EPOCH_SCHEMA, Descent, best_epoch
from foldwise.operators.explaining import Explainer
from foldwise.operators.regression import Line, Moments
from foldwise.operators.stages import FittedChain
from foldwise.operators.summaries import describe_groups
from foldwise.plans import presets
from foldwise.plans.outputs import Outputs, job_outputs
from foldwise.plans.preparation import (
    PASSENGERS,
    PreparedData,
    Recipe,
    Source,
    build_custom_recipe,
)
from foldwise.session import (
    run_concurrently,
    case_sensitive_if_needed,
    create_local_dataframe,
)
from foldwise.tuning.comparing import holdout_aucs, random_designs
from foldwise.tuning.halving import HalvingSearch

REPORTED_THRESHOLDS = (0.5, 0.2)


class StudyResult(NamedTuple):
    """A trained model and its evaluation results on the test set."""

    model: Transformer
    settings: Settings
    scored: DataFrame
    thresholds: DataFrame
    figures: dict

    def with_settings(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.lit(value) for name, value in self.settings.items()}
        )


@dataclass
class Study:
    data: PreparedData
    outputs: Outputs

    def part(self, name: str) -> "Study":
        return Study(self.data, self.outputs.part(name))

    def run(self, estimator: Estimator | HalvingSearch) -> StudyResult:
        """Fit or tune on the training set, save the model and evaluate it on the test set."""
        spark, settings = self.data.rows.sparkSession, {}
        if isinstance(estimator, HalvingSearch):
            result = estimator.run(self.data.train)
            model = result.model
            settings = result.best_settings
            self.outputs.write_summary(
                "history", result.history(spark), ["round_no", "place"]
            )
            self.outputs.note(best_settings=settings)
        else:
            model = estimator.fit(self.data.train)
        pipeline = FittedChain(
            [("prepare", self.data.preparation), ("classify", model)]
        )
        model = self.outputs.keep("model", pipeline)["classify"]
        output_columns = [self.data.id_column, self.data.label, "score", "prediction"]
        scored = model.transform(self.data.test).select(*map(column, output_columns))
        scored = self.outputs.write_rows("test_scores", scored)
        return StudyResult(model, settings, scored, *self._evaluate(scored))

    def _evaluate(self, scored: DataFrame) -> tuple[DataFrame, dict]:
        spark = scored.sparkSession
        scored = metrics.to_scored_frame(scored, self.data.label)
        is_correct = [
            decide(F.col("score"), t) == F.col("label") for t in REPORTED_THRESHOLDS
        ]
        metric_dfs = [
            metrics.threshold_table(scored).select("threshold", *metrics.RATES),
            metrics.roc_auc(scored),
            scored.agg(
                F.avg(metrics.cross_entropy()),
                *[F.avg(c.cast("int")) for c in is_correct],
            ),
        ]
        rates, (auc_row,), ((loss, *accuracies),) = run_concurrently(
            spark, lambda df: df.collect(), metric_dfs
        )
        test_metrics = {
            "n_positive": auc_row.n_positive,
            "auc": auc_row.auc,
            "log_loss": loss,
            "accuracy_above": dict(zip(REPORTED_THRESHOLDS, accuracies)),
            "best_f1": max(row.f1 for row in rates),
            "best_accuracy": max(row.accuracy for row in rates),
        }
        thresholds = create_local_dataframe(spark, rates, metric_dfs[0].schema.toDDL())
        self.outputs.write_summary("thresholds", thresholds, ["threshold"])
        self.outputs.note(test=test_metrics)
        return thresholds, test_metrics


@contextmanager
def _open_study(
    spark: SparkSession, source: Source, output: str, recipe: Recipe
) -> Iterator[Study]:
    with job_outputs(spark, output) as outputs:
        data = recipe.prepare(spark, source, outputs)
        with case_sensitive_if_needed(data.rows):
            yield Study(data, outputs)


def train_and_evaluate(
    spark: SparkSession,
    source: Source,
    output: str,
    estimator_factory: Callable[[presets.Columns], Estimator | HalvingSearch],
    recipe: Recipe = PASSENGERS,
    label: str | None = None,
) -> StudyResult:
    """Run a study of the classifier or search that ``estimator_factory`` builds for the columns."""
    recipe = dataclasses.replace(recipe, label=label or recipe.label)
    with _open_study(spark, source, output, recipe) as study:
        return study.run(estimator_factory(study.data.columns))


def train_on_custom_table(
    spark: SparkSession,
    source: Source,
    output: str,
    id_column: str,
    label: str,
    stages: Sequence[tuple[str, Transformer | Estimator]],
    estimator_factory: Callable[[presets.Columns], Estimator | HalvingSearch],
    seed: int = 1,
    test_fraction: float = 0.2,
) -> StudyResult:
    """Run a study on any table, taking its features from the output of the fitted ``stages``."""
    recipe = build_custom_recipe(id_column, label, stages, seed, test_fraction)
    return train_and_evaluate(spark, source, output, estimator_factory, recipe)


def _tuned_scores(result: StudyResult) -> DataFrame:
    return result.with_settings(result.scored.drop("prediction"))


def tune_neighbors(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Tune a k-NN classifier. Returns its threshold table, empty with too few training rows."""
    with _open_study(spark, source, output, recipe) as study:
        search = presets.neighbor_search(study.data.columns, start_rows=30)
        if study.data.n_train < search.start_rows:
            rates_ddl = ", ".join(
                f"{name} double" for name in ("threshold", *metrics.RATES)
            )
            return create_local_dataframe(
                spark, [], f"{rates_ddl}, k int, p int, weights string"
            )
        result = study.run(search)
    return result.with_settings(result.thresholds)


def tune_svm(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Tune a support vector classifier over kernel, C and gamma. Returns its test scores."""
    return _tuned_scores(
        train_and_evaluate(spark, source, output, presets.svm_search, recipe)
    )


def tune_tree(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Tune a decision tree over criterion, features per split and depth. Returns test scores."""
    return _tuned_scores(
        train_and_evaluate(spark, source, output, presets.tree_search, recipe)
    )


def tune_boosting(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Tune gradient boosting over 10,080 candidates. Returns the best model's test scores."""
    return _tuned_scores(
        train_and_evaluate(spark, source, output, presets.boosting_search, recipe)
    )


def tune_penalties(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Tune the L1 and L2 leaf penalties of a small boosted model. Returns its test scores."""
    return _tuned_scores(
        train_and_evaluate(spark, source, output, presets.penalty_search, recipe)
    )


def train_forest(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Train an untuned random forest. Returns its test scores."""
    with _open_study(spark, source, output, recipe) as study:
        return study.run(RandomForest(*study.data.columns)).scored


def compare_tree_models(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Train five tree-based models on the same train/test split. Returns metrics per model."""
    with _open_study(spark, source, output, recipe) as study:
        columns = study.data.columns
        estimators = {
            "tuned_tree": presets.tree_search(columns),
            "forest": RandomForest(*columns),
            "boosting": Boosting(*columns),
            "tuned_boosting": presets.boosting_search(columns),
            "penalised_boosting": presets.penalty_search(columns),
        }
        substudies = {name: study.part(name) for name in estimators}
        results = run_concurrently(
            spark, lambda name: substudies[name].run(estimators[name]), estimators
        )
    metric_names = ("n_positive", "auc", "best_f1", "best_accuracy")
    return create_local_dataframe(
        spark,
        [
            (
                name,
                study.data.n_test,
                *[result.figures[metric] for metric in metric_names],
            )
            for name, result in zip(estimators, results)
        ],
        "model_name string, n_test bigint, n_positive bigint, auc double, best_f1 double, "
        "best_accuracy double",
    )


def _run_logistic(study: Study) -> StudyResult:
    data, outputs = study.data, study.outputs
    result = study.run(LogisticCV(*data.columns))
    model = result.model
    fold_accuracies = model.validation.table(data.rows.sparkSession)
    outputs.write_summary("fold_accuracies", fold_accuracies, ["c_no", "fold_no"])
    fold_summary = describe_groups(
        fold_accuracies, "accuracy", ["c"], small_groups=True
    )
    outputs.write_summary("fold_summary", fold_summary, ["c"])
    train_metrics = metrics.compute_confusion_metrics(
        metrics.to_scored_frame(model.transform(data.train), data.label)
    )
    penalty = {"c": model.c, "lambda": 1 / model.c}
    outputs.note(
        **penalty, weights=model.terms, train_accuracy=train_metrics.first().accuracy
    )
    return result._replace(settings={"c": model.c})


def train_logistic(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Fit logistic regression with cross-validated regularization. Returns its test scores."""
    with _open_study(spark, source, output, recipe) as study:
        result = _run_logistic(study)
    return result.with_settings(result.scored)


def weigh_features(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Fit untuned logistic regression. Returns each term's coefficient and training row count."""
    with _open_study(spark, source, output, recipe) as study:
        data = study.data
        result = study.run(Logistic(*study.data.columns))
        raw_features = {*recipe.features, *recipe.optional_features} or data.features
        indicators = [name for name in data.features if name not in raw_features]
        counts = data.train.agg(
            F.count("*"), *[F.count_if(column(c) == 1) for c in indicators]
        )
        n_rows_by_term = dict(zip(["intercept", *indicators], counts.first()))
        rows = [
            (
                term,
                n_rows_by_term.get(term, data.n_train),
                weight,
                result.figures["auc"],
            )
            for term, weight in result.model.terms.items()
        ]
        schema = "term string, n_rows bigint, weight double, test_auc double"
        study.outputs.write_summary(
            "weights",
            weights_df := create_local_dataframe(spark, rows, schema),
            ["term"],
        )
    return weights_df


def explain_logistic(
    spark: SparkSession,
    source: Source,
    output: str,
    row: Mapping[str, float],
    recipe: Recipe = PASSENGERS,
) -> DataFrame:
    """Train as in ``train_logistic``, save an explainer and explain the prediction for ``row``.

    ``row`` maps feature names to preprocessed values.
    """
    with _open_study(spark, source, output, recipe) as study:
        result = _run_logistic(study)
        explainer = Explainer.fit(study.data.train, study.data.features)
        explainer = study.outputs.keep("explainer", explainer)
        features = {name: double(value) for name, value in row.items()}
        request = (
            spark.range(0, 1, numPartitions=1).toDF("_request").withColumns(features)
        )
        explanation = explainer.explain(request, result.model, "_request").drop(
            "_request"
        )
        return result.with_settings(
            study.outputs.write_rows("explanation", explanation)
        )


def _run_network(study: Study, network: Network) -> StudyResult:
    result = study.run(network)
    history = result.model.history(study.data.rows.sparkSession)
    study.outputs.write_summary("epochs", history, ["epoch"])
    (penalty,) = study.data.test.select(result.model.penalty()).groupBy().avg().first()
    result.figures["loss"] = (
        None if penalty is None else result.figures["log_loss"] + penalty
    )
    return result._replace(settings={"n_epochs": len(result.model.losses)})


def train_network(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Train the default neural network with dropout and early stopping. Returns its test scores."""
    with _open_study(spark, source, output, recipe) as study:
        return _tuned_scores(_run_network(study, Network(*study.data.columns)))


def search_networks(
    spark: SparkSession,
    source: Source,
    output: str,
    recipe: Recipe = PASSENGERS,
    n_trials: int = 40,
    holdout_rows: int = 250,
    seed: int = 1234,
) -> DataFrame:
    """Tune a network by random search on holdout AUC and refit the best. Returns the trials."""
    schema = (
        "trial_no int, units array<int>, activations array<string>, dropouts array<double>, "
        "learning_rate double, holdout_auc double, is_best boolean, test_auc double"
    )
    with _open_study(spark, source, output, recipe) as study:
        if study.data.n_train <= holdout_rows:
            return create_local_dataframe(spark, [], schema)
        network = Network(*study.data.columns, seed=seed)
        configs = random_designs(n_trials, seed)
        network_without_early_stopping = network.with_settings({"patience": None})
        aucs = holdout_aucs(
            network_without_early_stopping, configs, study.data.train, holdout_rows
        )
        best = max(range(n_trials), key=lambda trial: aucs[trial] or 0.0)
        study.outputs.note(best_settings=configs[best])
        test_auc = _run_network(study, network.with_settings(configs[best])).figures[
            "auc"
        ]
        trials = [
            (
                trial + 1,
                *config.values(),
                auc,
                trial == best,
                test_auc if trial == best else None,
            )
            for trial, (config, auc) in enumerate(zip(configs, aucs))
        ]
        return study.outputs.write_rows(
            "trials", create_local_dataframe(spark, trials, schema)
        )


def regress_fare(
    spark: SparkSession,
    source: Source,
    output: str,
    recipe: Recipe = PASSENGERS,
    x: str = "age",
    y: str = "fare",
) -> DataFrame:
    """Fit linear regression by least squares and by 100 epochs of SGD, and evaluate both."""
    with _open_study(spark, source, output, recipe) as study:
        history = Descent(x, y, order=recipe.id_column).epochs(study.data.train)
        study.outputs.write_summary(
            "epochs", create_local_dataframe(spark, history, EPOCH_SCHEMA), ["epoch"]
        )
        train = Moments.of(study.data.train, x, y)
        test = Moments.of(study.data.test, x, y)

        def evaluate_fit(
            method: str, line: Line | None, epoch: int | None = None
        ) -> tuple:
            w, b = line or (None, None)
            return method, w, b, epoch, train.mse(line), test.mse(line), test.r2(line)

        best = best_epoch(history)
        sgd_fit = (Line(best.w, best.b), best.epoch) if best else (None,)
        results_df = create_local_dataframe(
            spark,
            [
                evaluate_fit("least_squares", train.least_squares()),
                evaluate_fit("descent", *sgd_fit),
            ],
            "method string, w double, b double, best_epoch int, train_mse double, "
            "test_mse double, test_r2 double",
        )
        study.outputs.write_summary("lines", results_df, ["method"])
    return results_df
