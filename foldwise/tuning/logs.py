"""A log of per-fold fit scores, and reports built from it.

The schema is (search_id, round_no, n_resources, params, fold_no, score).
A candidate is identified by its ``params`` string. Reports deduplicate repeated fits, and a null
or non-finite score marks a failed fit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import TIE_DECIMALS, finite
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_row_number
from foldwise.operators.summaries import describe_groups
from foldwise.session import create_local_dataframe, materialize
from foldwise.sources.published import publishing, list_versions
from foldwise.sources.tables import SCHEMAS

ROUND_KEY = ["search_id", "round_no"]
TRIAL_KEY = [*ROUND_KEY, "params"]

FoldScores = dict[str, list[float | None]]
"""Maps each ``params`` string to its per-fold scores."""


@dataclass(frozen=True)
class FitLog:
    """Stores the fit scores of one search on one table, written a full round at a time."""

    folder: str
    search_id: int = 1

    def write(
        self, spark: SparkSession, round_no: int, n_rows: int, scores: FoldScores
    ) -> None:
        fits = [
            (self.search_id, round_no, n_rows, params, fold_no, score)
            for params, fold_scores in scores.items()
            for fold_no, score in enumerate(fold_scores)
        ]
        with publishing(spark, self.folder, round_no) as path:
            create_local_dataframe(spark, fits, SCHEMAS["fold_scores"]).coalesce(
                1
            ).write.parquet(path)

    def read(self, spark: SparkSession, round_no: int) -> FoldScores | None:
        """Return the scores for one round, or None if it has not been logged."""
        if (path := list_versions(spark, self.folder).get(round_no)) is None:
            return None
        scores = {}
        for fit in spark.read.parquet(path).toArrow().sort_by("fold_no").to_pylist():
            scores.setdefault(fit["params"], []).append(fit["score"])
        return scores

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all logged fits, in the schema that this module's reports expect."""
        return spark.read.parquet(*list_versions(spark, self.folder).values())


def _deduplicate_fits(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy(*TRIAL_KEY, "fold_no").agg(
        F.max("n_resources").alias("n_resources"), F.max(finite("score")).alias("score")
    )


def _aggregate_trials(
    log_df: DataFrame, n_folds: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per candidate and round. A failed or missing fit makes the mean null."""
    all_folds_scored = f"count(*) = {n_folds} AND count(score) = {n_folds}"
    return (
        _deduplicate_fits(log_df)
        .groupBy(*TRIAL_KEY)
        .agg(
            F.expr("max(n_resources) AS n_resources"),
            F.expr("count(*) AS n_folds"),
            F.expr("count(*) - count(score) AS n_failed"),
            F.expr(f"if({all_folds_scored}, avg(score), NULL) AS mean_test_score"),
            *extra_aggs,
        )
    )


def _trial_sort_keys() -> list[Column]:
    """Return keys that sort by rounded mean descending, nulls last, then by ``params``."""
    neg_score = F.expr(
        f"coalesce(0D - round(mean_test_score, {TIE_DECIMALS}), double('Infinity'))"
    )
    return [neg_score, F.col("params")]


def search_history(log_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each candidate's mean score and its rank (``place``) within each round."""
    ranked_df = with_row_number(
        _aggregate_trials(log_df, n_folds), _trial_sort_keys(), "place", by=ROUND_KEY
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def search_winners(log_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each search's candidate and fit counts, and the best candidate of its last round."""
    rank_key = F.struct(-F.col("round_no"), *_trial_sort_keys(), "mean_test_score")
    return (
        _aggregate_trials(log_df, n_folds)
        .groupBy("search_id")
        .agg(
            F.count_distinct("params").alias("n_candidates"),
            F.sum("n_folds").alias("n_fits"),
            F.max("round_no").alias("last_round"),
            F.min(rank_key).alias("best"),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "if(best.mean_test_score IS NULL, NULL, best.params) AS best_params",
            "best.mean_test_score AS best_score",
        )
    )


def fits_to_resume(log_df: DataFrame, n_folds: int = 5, factor: int = 2) -> DataFrame:
    """Return the fits that each interrupted search must run next, excluding logged fits.

    These are the fits missing from its latest round or, if that round is complete and the search
    is not finished, all fits of the candidates that advance to the next round.
    """
    searches_df = log_df.groupBy("search_id").agg(
        F.max("round_no").alias("latest"),
        F.count_distinct("params").alias("n_candidates"),
    )
    trials_df = _aggregate_trials(
        log_df, n_folds, F.expr("collect_set(fold_no) AS done")
    )
    recent_df = LookupTable.of(materialize(searches_df), ["search_id"]).attach(
        trials_df
    )
    recent_df = recent_df.filter("round_no >= latest - 1")
    all_folds = f"sequence(0, {n_folds - 1})"
    logged_folds = "flatten(collect_list(done) FILTER (WHERE round_no = latest))"
    progress_df = materialize(
        with_row_number(
            recent_df, _trial_sort_keys(), "place", by=ROUND_KEY, size="n_tried"
        )
        .withColumn("survives", F.expr(f"place <= ceil(n_tried / {factor})"))
        .filter("round_no = latest OR survives")
        .groupBy("search_id", "latest", "n_candidates", "params")
        .agg(
            F.expr(f"array_except({all_folds}, {logged_folds}) AS missing"),
            F.expr("any(round_no = latest AND survives) AS advances"),
        )
    )
    incomplete_df = progress_df.filter("size(missing) > 0")
    incomplete_searches = LookupTable.of(
        incomplete_df.select("search_id").distinct(), ["search_id"]
    )
    advancing_df = progress_df.filter(
        f"advances AND pow({factor}, latest + 1) <= n_candidates"
    )
    return incomplete_df.selectExpr(
        "search_id", "latest AS round_no", "params", "explode(missing) AS fold_no"
    ).union(
        incomplete_searches.attach(advancing_df, "left_anti").selectExpr(
            "search_id", "latest + 1", "params", f"explode({all_folds})"
        )
    )


def describe_fold_scores(log_df: DataFrame) -> DataFrame:
    """Return summary statistics of each trial's scores across its folds."""
    return describe_groups(
        _deduplicate_fits(log_df), "score", TRIAL_KEY, small_groups=True
    )
