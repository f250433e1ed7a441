"""Explain individual predictions with local linear surrogates (LIME; Ribeiro et al., 2016).

Samples are drawn from the training distribution independently of the row being explained, so one
sample set is scored and reused for all rows. The model runs once per row instead of 5,000 times.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_list_array, to_matrix
from foldwise.functions.checks import require_columns, require_numeric
from foldwise.functions.values import column, finite, is_complete, quoted
from foldwise.operators.quantiles import compute_quartiles
from foldwise.operators.summaries import stable_stddev
from foldwise.session import create_local_dataframe
from foldwise.sources.saved import Saveable

KERNEL_WIDTH = 0.75
RIDGE = 1.0


@dataclass
class Bin:
    """Training statistics for one right-inclusive bin of a feature."""

    bin_no: int
    lower_edge: float
    upper_edge: float
    n_rows: int
    frequency: float
    mean: float
    std: float

    def value_at(self, quantile: float) -> float:
        """Return a quantile of the bin's normal distribution, truncated to the bin edges."""
        if not self.std:
            return self.mean
        normal = NormalDist(self.mean, self.std)
        low = normal.cdf(self.lower_edge)
        high = normal.cdf(self.upper_edge)
        return normal.inv_cdf(min(max(low + quantile * (high - low), 1e-15), 1 - 1e-15))


def _assign_bins(cuts: dict[str, list[float]]) -> Column:
    """Return each feature's bin index: the number of cut points strictly below its value."""
    bin_exprs = [
        " + ".join(
            ["0", *[f"int({quoted(name)} > double('{cut}'))" for cut in feature_cuts]]
        )
        for name, feature_cuts in cuts.items()
    ]
    return F.expr(f"array({', '.join(bin_exprs)})")


@dataclass
class Explainer(Saveable):
    """LIME explainer that stores each feature's distinct quartiles and non-empty training bins."""

    cuts: dict[str, list[float]]
    bins: dict[str, list[Bin]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Explainer":
        require_numeric(train_df, features, "Explainer")
        cuts = {
            name: sorted(set(q) - {None})
            for name, q in compute_quartiles(train_df, features).items()
        }
        value = F.col("value")
        bin_stats = (
            train_df.select(
                _assign_bins(cuts).alias("bins"),
                F.posexplode(F.array(*map(finite, features))).alias("place", "value"),
            )
            .filter(value.isNotNull())
            .groupBy("place", F.expr("bins[place]"))
            .agg(
                F.count("*"),
                F.min(value),
                F.max(value),
                F.avg(value),
                stable_stddev(value, False),
            )
            .collect()
        )
        bins = {}
        for feature_idx, (name, feature_cuts) in enumerate(cuts.items()):
            feature_stats = sorted(
                row[1:] for row in bin_stats if row.place == feature_idx
            )
            total, bins[name] = sum(n_rows for _, n_rows, *_ in feature_stats), []
            for bin_no, n_rows, min_value, max_value, mean, std in feature_stats:
                # The outer bins have only one cut point, so bound them by the feature's min and max.
                lower, upper = [min_value, *feature_cuts, max_value][
                    bin_no : bin_no + 2
                ]
                bins[name].append(
                    Bin(bin_no, lower, upper, n_rows, n_rows / total, mean, std)
                )
        return cls(cuts, bins)

    def bins_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark,
            [
                (name, *astuple(bin_))
                for name, feature_bins in self.bins.items()
                for bin_ in feature_bins
            ],
            "feature string, bin_no int, lower_edge double, upper_edge double, n_rows bigint, "
            "frequency double, mean double, std double",
        )

    def explain(
        self,
        df: DataFrame,
        model: Transformer,
        id_column: str,
        n_samples: int = 5000,
        seed: int = 1234,
        n_features: int | None = None,
    ) -> DataFrame:
        """Estimate each feature's contribution to the ``score`` of each complete row.

        ``model`` is any transformer that reads the features by name and adds a ``score`` column.
        The result has one row per id and feature, ranked by absolute weight in ``place``.
        ``n_features`` limits the output to the top features; the fit always uses all of them.
        """
        features = list(self.cuts)
        if n_features is not None and n_features < 1:
            raise ValueError(
                f"Explainer: n_features must be at least 1, not {n_features}"
            )
        require_numeric(df, features, "Explainer")
        require_columns(df, [id_column], "Explainer")
        samples = (
            model.transform(self._draw(df.sparkSession, n_samples - 1, seed))
            .groupBy("_bins")
            .agg(F.count("*").alias("n"), F.avg("score").alias("score"))
            .toArrow()
        )
        fit_batches = partial(
            _fit_local_surrogates,
            to_matrix(samples["_bins"], len(features)),
            samples["n"].to_numpy(),
            samples["score"].to_numpy(),
        )
        scored_df = model.transform(df.filter(is_complete(features))).select(
            column(id_column).alias("id"),
            F.col("score").alias("model_score"),
            F.array(*map(finite, features)).alias("values"),
            _assign_bins(self.cuts).alias("bins"),
        )
        fitted_df = scored_df.mapInArrow(
            fit_batches, f"{scored_df.schema.toDDL()}, fit array<double>"
        )
        sort_keys_sql = "transform(bins, (bin, at) -> struct(-abs(fit[at + 1]), at))"
        ranking_sql = (
            f"slice(sort_array({sort_keys_sql}), 1, {n_features or len(features)})"
        )
        conditions = F.lit([self._conditions(name) for name in features])
        feature_idx = F.col("entry.at")
        return fitted_df.selectExpr(
            "*", f"posexplode({ranking_sql}) AS (rank, entry)"
        ).select(
            F.col("id").alias(id_column),
            F.lit(features)[feature_idx].alias("feature"),
            F.expr("values[entry.at] AS feature_value"),
            F.expr("bins[entry.at] AS bin_no"),
            conditions[feature_idx][F.expr("bins[entry.at]")].alias("condition"),
            F.expr("fit[entry.at + 1] AS weight"),
            F.expr("rank + 1 AS place"),
            F.expr("fit[0] AS intercept"),
            F.expr(
                "aggregate(fit, 0D, (total, term) -> total + term) AS local_prediction"
            ),
            "model_score",
        )

    def _conditions(self, name: str) -> list[str]:
        """Return a human-readable range condition for each bin of a feature."""
        cuts = [f"{cut:.2f}" for cut in self.cuts[name]]
        inner_conditions = [
            f"{low} < {name} <= {high}" for low, high in zip(cuts, cuts[1:])
        ]
        return [f"{name} <= {cuts[0]}", *inner_conditions, f"{name} > {cuts[-1]}"]

    def _draw(self, spark: SparkSession, n_samples: int, seed: int) -> DataFrame:
        """Sample each feature by drawing a bin weighted by frequency, then a value within it."""
        rng = np.random.default_rng(seed)
        columns, bin_indices = {}, []
        for name, feature_bins in self.bins.items():
            if not feature_bins:
                raise ValueError(f"Explainer: {name!r} had no training values")
            sampled_bins = rng.choice(
                feature_bins, n_samples, p=[bin_.frequency for bin_ in feature_bins]
            )
            columns[name] = [
                bin_.value_at(u) for bin_, u in zip(sampled_bins, rng.random(n_samples))
            ]
            bin_indices.append([bin_.bin_no for bin_ in sampled_bins])
        columns["_bins"] = pa.array(zip(*bin_indices), pa.list_(pa.int32()))
        return spark.createDataFrame(pa.table(columns))


def _fit_local_surrogates(
    sample_bins: np.ndarray,
    sample_counts: np.ndarray,
    sample_scores: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``fit``: the intercept and weights of a ridge regression of score on same-bin indicators.

    Rows in the same bins share their normal equations. The explained row's score is one additional
    sample, and the solution is linear in that score.
    """
    n_features = sample_bins.shape[1]
    instance = np.ones(n_features + 1)
    penalty = RIDGE * np.diag([0.0] + [1.0] * n_features)
    for batch in batches:
        unique_bins, inverse_idx = np.unique(
            to_matrix(batch["bins"], n_features), axis=0, return_inverse=True
        )
        solutions = np.empty((len(unique_bins), n_features + 1, 2))
        for solution, bins in zip(solutions, unique_bins):
            design = np.column_stack([np.ones(len(sample_bins)), sample_bins == bins])
            n_mismatches = n_features + 1 - design.sum(axis=1)
            weighted = (
                design.T
                * sample_counts
                * np.exp(-n_mismatches / (2 * KERNEL_WIDTH**2 * n_features))
            )
            normal_matrix = weighted @ design + np.outer(instance, instance) + penalty
            rhs = np.column_stack([weighted @ sample_scores, instance])
            solution[:] = np.linalg.solve(normal_matrix, rhs)
        instance_scores = batch["model_score"].to_numpy(zero_copy_only=False)[:, None]
        coefs = (
            solutions[inverse_idx, :, 0]
            + solutions[inverse_idx, :, 1] * instance_scores
        )
        lengths = np.full(len(coefs), n_features + 1)
        yield batch.append_column(
            "fit", to_list_array(lengths, pa.array(coefs.ravel()))
        )
