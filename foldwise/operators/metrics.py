"""Evaluation metrics for binary classifiers.

Metrics take a DataFrame with ``label`` and ``score`` columns and optional ``by`` grouping columns,
so one job can evaluate any number of models. Only rows with a 0/1 label and a finite score count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.checks import require_numeric
from foldwise.functions.values import (
    TIE_DECIMALS,
    clip_to_bounds,
    column,
    is_finite,
    is_binary_label,
    ratio_or_zero,
    round_half_even,
)
from foldwise.operators.quantiles import SKETCH_ACCURACY
from foldwise.operators.ranking import with_row_number, with_bucket_index
from foldwise.session import materialize, get_parallelism

THRESHOLDS = tuple(step / 20 for step in range(21))
RATES = ("precision", "recall", "f1", "accuracy")
RATE_DECIMALS = 2
PROBABILITY_FLOOR = 1e-7
SCORES_PER_WINDOW = 200_000
RANGES_PER_TASK = 4
SKETCH_POINTS = 1000


def to_scored_frame(
    df: DataFrame, label: str, *extra_columns: str, score: str = "score"
) -> DataFrame:
    """Select ``extra_columns`` plus the ``label`` and ``score`` columns this module expects."""
    return df.select(
        *map(column, extra_columns),
        column(label).alias("label"),
        column(score).alias("score"),
    )


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    require_numeric(scored_df, ["label", "score"], "metrics")
    return scored_df.filter(is_binary_label("label") & is_finite("score"))


def confusion_counts(threshold: float = 0.5) -> list[Column]:
    """Return tp, fp, fn and tn aggregates, predicting 1 when score > threshold."""
    predicted = F.col("score") > threshold
    actual = F.col("label") == 1
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    ]


def classification_rates() -> dict[str, Column]:
    """Return precision, recall, F1 and accuracy from the confusion counts, or 0 where undefined."""
    fractions = {
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
        "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    }
    return {
        name: ratio_or_zero(*map(F.expr, parts)) for name, parts in fractions.items()
    }


def compute_confusion_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts and unrounded rates, predicting 1 when score > threshold."""
    counts = (
        filter_valid_scores(scored_df)
        .groupBy(*map(column, by))
        .agg(*confusion_counts(threshold))
    )
    return counts.withColumns(classification_rates())


def cross_entropy() -> Column:
    """Return the per-row log loss. Scores are clipped away from 0 and 1 to keep it finite."""
    probability = clip_to_bounds("score", PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return -F.log(F.when(F.col("label") == 1, probability).otherwise(1 - probability))


def log_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    groups = filter_valid_scores(scored_df).groupBy(*map(column, by))
    return groups.agg(
        F.count("*").alias("n_rows"), F.avg(cross_entropy()).alias("log_loss")
    )


def accuracy_by_outcomes(
    scores: DataFrame,
    outcomes: DataFrame,
    join_key: str,
    by: Sequence[str],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute accuracy at each threshold against a separate table of (join key, label) rows.

    Predicts 1 when score > threshold. Rows without a valid score or label are counted as skipped.
    Scores are pre-aggregated by group and join key so that hot keys do not skew the join.
    """
    has_score = is_finite("score")
    group_columns = [*map(column, by)]
    counts = scores.groupBy(*group_columns, column(join_key)).agg(
        F.count("*").alias("n_all"),
        F.count_if(has_score).alias("n_scored"),
        F.array(
            *[F.count_if(has_score & (F.col("score") > t)) for t in thresholds]
        ).alias("above"),
    )
    valid_labels = outcomes.filter(is_binary_label("label")).select(
        column(join_key), "label"
    )
    correct_counts = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.expr(
                f"sum(CASE label WHEN 1 THEN above[{i}] WHEN 0 THEN n_scored - above[{i}] END)"
            ).alias("n_right"),
        )
        for i, threshold in enumerate(thresholds)
    ]
    return (
        counts.join(valid_labels, join_key, "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("n_all").alias("n_all"),
            F.expr("sum(if(label IS NULL, 0, n_scored)) AS n_judged"),
            F.array(*correct_counts).alias("right"),
        )
        .select("*", F.inline("right"))
        .select(
            *group_columns,
            "threshold",
            "n_judged",
            F.expr("n_all - n_judged AS n_skipped"),
            F.try_divide("n_right", "n_judged").alias("accuracy"),
        )
    )


def _label_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def count_by_threshold_bin(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Count positives and negatives between adjacent thresholds. Supports streaming DataFrames."""
    binned_df = with_bucket_index(
        filter_valid_scores(scored_df), "score", thresholds, "bin"
    )
    return binned_df.groupBy(*map(column, by), "bin").agg(*_label_count_exprs())


def thresholds_from_bins(
    bins: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Convert the output of ``count_by_threshold_bin`` into a threshold table."""
    first_bin = {t: i for i, t in enumerate(sorted(set(thresholds)), start=1)}
    thresholds_sql = ", ".join(
        f"struct(double('{float(t)}'), {first_bin[t]})" for t in thresholds
    )

    def sum_bins(count_field: str, operator: str) -> Column:
        count_sql = f"if(item.bin {operator} first_bin, item.{count_field}, 0)"
        return F.expr(f"aggregate(bins, 0L, (total, item) -> total + {count_sql})")

    return (
        bins.groupBy(*map(column, by))
        .agg(F.expr("collect_list(struct(bin, positives, negatives)) AS bins"))
        .selectExpr("*", f"inline(array({thresholds_sql})) AS (threshold, first_bin)")
        .select(
            *map(column, by),
            "threshold",
            sum_bins("positives", ">=").alias("tp"),
            sum_bins("negatives", ">=").alias("fp"),
            sum_bins("positives", "<").alias("fn"),
            sum_bins("negatives", "<").alias("tn"),
        )
        .withColumns(
            {
                name: round_half_even(rate, RATE_DECIMALS)
                for name, rate in classification_rates().items()
            }
        )
    )


def threshold_table(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and rates at each threshold, predicting 1 when score >= threshold.

    Rates are rounded to two decimals. All thresholds share one scan, and each group is
    pre-aggregated to one row per threshold before the shuffle.
    """
    thresholds = [float(threshold) for threshold in thresholds]
    if not thresholds:
        raise ValueError("threshold_table: give at least one threshold")
    return thresholds_from_bins(
        count_by_threshold_bin(scored_df, by, thresholds), by, thresholds
    )


def find_best_thresholds(threshold_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a threshold table's best F1 and accuracy, and the lowest threshold achieving each."""
    return threshold_df.groupBy(*map(column, by)).agg(
        F.expr("max(f1) AS best_f1"),
        F.expr("max_by(threshold, struct(f1, -threshold)) AS f1_threshold"),
        F.expr("max(accuracy) AS best_accuracy"),
        F.expr("max_by(threshold, struct(accuracy, -threshold)) AS accuracy_threshold"),
    )


def _count_concordant_pairs(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives, negatives and concordant pairs per group. Tied pairs count as half."""
    score_window = Window.partitionBy(*map(column, by)).orderBy("score")
    negatives_below = F.sum("negatives").over(
        score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.withColumn("below", negatives_below)
        .groupBy(*map(column, by))
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.expr("sum(positives * (coalesce(below, 0) + negatives / 2)) AS wins"),
        )
    )


def _merge_ranges(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the counts from each group's small set of score ranges.

    Each positive also forms a concordant pair with every negative in a lower range.
    """
    concordant_pairs_sql = """aggregate(
        sort_array(collect_list(struct(range, positives, negatives, wins))),
        struct(0D AS below, 0D AS wins),
        (sum, one) -> struct(
            sum.below + one.negatives AS below,
            sum.wins + one.wins + one.positives * sum.below AS wins
        )
    ).wins AS wins"""
    return ranges.groupBy(*map(column, by)).agg(
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
        F.expr("coalesce(sum(negatives), 0) AS n_negative"),
        F.expr(concordant_pairs_sql),
    )


def auc_from_counts(
    counts: DataFrame, by: Sequence[str] = (), group_rows: int | None = None
) -> DataFrame:
    """Compute exact ROC AUC from the ``positives`` and ``negatives`` at each distinct ``score``.

    Scores are partitioned into ranges of similar size. Pairs are counted within each range in
    parallel, then across ranges. ``group_rows`` is an optional upper bound on the rows per group;
    range partitioning is skipped when it is small enough.
    """
    if group_rows is not None and group_rows <= SCORES_PER_WINDOW:
        return _auc_by_ranges(counts, by, bounds=[])
    counts = materialize(counts)
    return _auc_by_ranges(counts, by, _score_bounds(counts))


def _score_bounds(counts: DataFrame) -> list[float]:
    n_ranges = RANGES_PER_TASK * get_parallelism(counts.sparkSession)
    probabilities = [step / n_ranges for step in range(1, n_ranges)]
    return counts.approxQuantile("score", probabilities, relativeError=0.25 / n_ranges)


def _auc_by_ranges(
    counts: DataFrame, by: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    ranges = _count_concordant_pairs(
        with_bucket_index(counts, "score", bounds, "range"), [*by, "range"]
    )
    auc = F.expr("try_divide(wins, double(n_positive) * n_negative)")
    return _merge_ranges(ranges, by).withColumn("auc", auc).drop("wins")


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), group_rows: int | None = None
) -> DataFrame:
    """Compute exact ROC AUC. Ties count as half; the AUC is null if either class is absent."""
    counts = (
        filter_valid_scores(scored_df)
        .groupBy(*map(column, by), "score")
        .agg(*_label_count_exprs())
    )
    return auc_from_counts(counts, by, group_rows)


def estimated_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.0012 in one scan that shuffles only quantile sketches.

    Each class's scores are approximated by evenly spaced quantiles. The rank error is at most
    0.0006 per class for any score distribution, and the AUC error is at most the sum of the two.
    """
    probabilities = ", ".join(
        f"{(step + 0.5) / SKETCH_POINTS}D" for step in range(SKETCH_POINTS)
    )
    sketch_sql = f"percentile_approx(double(score), array({probabilities}), {SKETCH_ACCURACY}) AS points"
    # Weight each quantile by its full class count so that the sums remain integers.
    counts = (
        filter_valid_scores(scored_df)
        .groupBy(*map(column, by), "label")
        .agg(*_label_count_exprs(), F.expr(sketch_sql))
        .withColumn("score", F.explode("points"))
        .groupBy(*map(column, by), "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    return auc_from_counts(counts, by, group_rows=2 * SKETCH_POINTS).withColumns(
        {
            name: F.expr(f"{name} div {SKETCH_POINTS}")
            for name in ("n_positive", "n_negative")
        }
    )


def build_scorecard(scored_df: DataFrame, model_column: str) -> DataFrame:
    """Return each model's AUC, best F1 and accuracy with their thresholds, and rank by AUC."""
    counts = materialize(
        filter_valid_scores(scored_df)
        .groupBy(column(model_column), "score")
        .agg(*_label_count_exprs())
    )
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    bins = (
        with_bucket_index(counts, "score", THRESHOLDS, "bin")
        .groupBy(column(model_column), "bin")
        .agg(*sums)
    )
    best_thresholds = find_best_thresholds(
        thresholds_from_bins(bins, [model_column]), [model_column]
    )
    n_rows = F.expr("n_positive + n_negative AS n_rows")
    auc_df = _auc_by_ranges(counts, [model_column], _score_bounds(counts))
    auc_df = auc_df.select(column(model_column), n_rows, "auc")
    scorecard = materialize(auc_df.join(best_thresholds, model_column))
    order = [F.round("auc", TIE_DECIMALS).desc_nulls_last(), column(model_column)]
    return with_row_number(scorecard, order, "place").withColumn(
        "place", F.col("place").cast("int")
    )
