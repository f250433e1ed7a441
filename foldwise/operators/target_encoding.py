"""Target encoding: replace each category with its label mean, shrunk towards the global mean.

Categories with fewer rows get stronger shrinkage (Micci-Barreca, 2001).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.checks import require_columns, require_numeric
from foldwise.functions.values import (
    TIE_DECIMALS,
    column,
    double,
    is_binary_label,
    nan_to_null,
)
from foldwise.operators.joins import LookupTable
from foldwise.operators.metrics import auc_from_counts
from foldwise.operators.stages import Learner, Stage
from foldwise.session import materialize


@dataclass
class TargetEncodingModel(Stage):
    """Apply fitted encodings. Missing or unseen categories become null for later imputation."""

    column: str
    codes: LookupTable

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.column], "TargetEncoder")
        encoded_df = self.codes.attach(
            df.withColumn("_category", nan_to_null(df, self.column))
        )
        return encoded_df.withColumn(self.column, F.col("_code")).drop(
            "_category", "_code"
        )


@dataclass
class TargetEncoder(Learner):
    """Fit target encodings on the rows labelled 0 or 1.

    The category mean has weight 0.5 at ``midpoint`` rows; ``smoothing`` controls how quickly that
    weight grows with the row count.
    """

    column: str
    label: str
    midpoint: float = 20.0
    smoothing: float = 10.0

    def count(self, df: DataFrame, *by: str) -> DataFrame:
        """Count rows and positives per category, including null. Supports streaming input."""
        require_columns(df, [self.column], "TargetEncoder")
        require_numeric(df, [self.label], "TargetEncoder")
        n_positive = F.count_if(column(self.label) == 1)
        return (
            df.filter(is_binary_label(self.label))
            .groupBy(nan_to_null(df, self.column).alias("category"), *by)
            .agg(F.count("*").alias("n_rows"), n_positive.alias("n_positive"))
        )

    def codes(self, counts: DataFrame) -> DataFrame:
        """Compute (category, n_rows, mean, code) from the output of ``count``."""
        (prior,) = counts.selectExpr("try_divide(sum(n_positive), sum(n_rows))").first()
        encoding = self._code(F.col("n_rows"), F.col("n_positive"), double(prior))
        return counts.filter("category IS NOT NULL").select(
            "category",
            "n_rows",
            F.expr("n_positive / n_rows AS mean"),
            encoding.alias("code"),
        )

    def _code(self, n_rows: Column, n_positive: Column, prior: Column) -> Column:
        weight = 1 / (1 + F.exp((self.midpoint - n_rows) / self.smoothing))
        return weight * F.try_divide(n_positive, n_rows) + (1 - weight) * prior

    def _fit(self, df: DataFrame) -> TargetEncodingModel:
        encodings = self.codes(materialize(self.count(df)))
        encodings = encodings.selectExpr("category AS _category", "code AS _code")
        return TargetEncodingModel(
            self.column, LookupTable.of(encodings, ["_category"])
        )

    def leakage(self, folds: DataFrame) -> DataFrame:
        """Return the AUC per ``fold_no`` for full-data encodings and for out-of-fold encodings.

        The difference measures the target leakage caused by encoding before cross-validation. Both
        AUCs are derived from the same counts per category and fold. Missing or unseen categories
        are scored with the global mean.
        """
        counts = materialize(self.count(folds, "fold_no"))
        totals = counts.groupBy("fold_no").sum("n_rows", "n_positive").collect()
        n_rows = sum(row[1] for row in totals)
        n_positive = sum(row[2] for row in totals)
        global_prior = double(n_positive / max(n_rows, 1))
        oof_prior = double(None)
        for fold_no, n_fold_rows, n_fold_positive in totals:
            oof_mean = (n_positive - n_fold_positive) / max(n_rows - n_fold_rows, 1)
            oof_prior = F.when(F.col("fold_no") == fold_no, oof_mean).otherwise(
                oof_prior
            )

        def build_score(rows_expr: str, positives_expr: str, prior: Column) -> Column:
            encoding = self._code(F.expr(rows_expr), F.expr(positives_expr), prior)
            category_score = F.when(F.col("category").isNotNull(), encoding)
            return F.round(F.coalesce(category_score, prior), TIE_DECIMALS)

        full_score = build_score("all_rows", "all_positive", global_prior)
        oof_score = build_score(
            "all_rows - n_rows", "all_positive - n_positive", oof_prior
        )
        category_window = Window.partitionBy("category")
        score_counts = (
            counts.withColumn("all_rows", F.sum("n_rows").over(category_window))
            .withColumn("all_positive", F.sum("n_positive").over(category_window))
            .select(
                "*",
                F.posexplode(F.array(full_score, oof_score)).alias("refitted", "score"),
            )
            .groupBy("fold_no", "refitted", "score")
            .agg(
                F.expr("sum(n_positive) AS positives"),
                F.expr("sum(n_rows - n_positive) AS negatives"),
            )
        )
        return (
            auc_from_counts(
                score_counts, ["fold_no", "refitted"], group_rows=counts.count()
            )
            .groupBy("fold_no")
            .agg(
                F.expr("max(n_positive + n_negative) AS n_rows"),
                F.expr("max(auc) FILTER (WHERE refitted = 0) AS auc_shared"),
                F.expr("max(auc) FILTER (WHERE refitted = 1) AS auc_refitted"),
            )
        )
