"""K-nearest-neighbor imputation of missing values (Troyanskaya et al., 2001)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_numeric
from foldwise.functions.nearest import Metric
from foldwise.functions.values import (
    column,
    double,
    feature_vector,
    finite,
    is_complete,
)
from foldwise.operators.joins import LookupTable
from foldwise.operators.neighbors import NeighborIndex
from foldwise.operators.stages import Learner, Stage
from foldwise.session import materialize

log = logging.getLogger(__name__)


@dataclass
class ImputerModel(Stage):
    """Fitted KNN imputer. Uses training rows as donors, or the column mean if there is no donor."""

    columns: Sequence[str]
    donors: NeighborIndex
    means: Sequence[float | None]
    exact: bool

    def filled_cells(self, df: DataFrame) -> DataFrame:
        """Return one row per missing value.

        Adds ``column_name``, ``donor_ids`` and ``filled_value``.
        """
        names = F.array(*map(F.lit, self.columns))
        fills_df = self._with_fills(
            df, "struct(_neighbors.id AS donor_ids, filled_value)"
        )
        return (
            fills_df.select("*", F.explode("_fills").alias("_place", "_fill"))
            .select("*", names[F.col("_place")].alias("column_name"), "_fill.*")
            .drop("_fills", "_place", "_fill")
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_df = self._with_fills(df, "filled_value").withColumns(
            {
                name: F.coalesce(finite(name), F.expr(f"_fills[{i}]"))
                for i, name in enumerate(self.columns)
            }
        )
        complete_df = df.filter(is_complete(self.columns))
        complete_df = complete_df.withColumns(
            {n: column(n).cast("double") for n in self.columns}
        )
        return complete_df.union(imputed_df.drop("_fills"))

    def _with_fills(self, df: DataFrame, fill_sql: str) -> DataFrame:
        """Return the incomplete rows, with a map from each missing column's index to ``fill_sql``.

        Feature vectors are deduplicated before the search, and complete rows skip the join.
        """
        require_numeric(df, self.columns, "KnnImputer")
        incomplete_df = df.filter(~is_complete(self.columns))
        incomplete_df = materialize(
            incomplete_df.withColumn("_vector", feature_vector(self.columns))
        )
        queries = (
            incomplete_df.select("_vector")
            .distinct()
            .selectExpr("_vector", "posexplode(_vector) AS (_wants, value)")
            .filter("isnan(value)")
            .drop("value")
        )
        metric = Metric(skip_missing=True, exact=self.exact)
        donor_sum_sql = (
            "aggregate(_neighbors, 0D, (total, donor) -> total + donor.value)"
        )
        donor_mean = F.expr(f"try_divide({donor_sum_sql}, size(_neighbors))")
        column_mean = F.array(*map(double, self.means))[F.col("_wants")]
        fills_df = (
            self.donors.search(queries, metric)
            .withColumn("filled_value", F.coalesce(donor_mean, column_mean))
            .groupBy("_vector")
            .agg(
                F.expr(
                    f"map_from_entries(collect_list(struct(_wants, {fill_sql}))) AS _fills"
                )
            )
        )
        return (
            LookupTable.of(materialize(fills_df), ["_vector"])
            .attach(incomplete_df)
            .drop("_vector")
        )


@dataclass
class KnnImputer(Learner):
    """Impute each missing value with the mean of the k nearest rows where that column is present.

    Distance is the mean squared difference over columns present in both rows, with ties broken by
    lowest id. Imputed values are never used as donors or in distances. If ``exact`` is False, the
    search is approximate and prunes regions that could only yield slightly closer donors.
    """

    columns: Sequence[str]
    id_column: str
    k: int = 5
    exact: bool = True

    def _fit(self, df: DataFrame) -> ImputerModel:
        require_numeric(df, [*self.columns, self.id_column], "KnnImputer")
        means = list(df.agg(*[F.avg(finite(name)) for name in self.columns]).first())
        if empty_columns := [
            name for name, mean in zip(self.columns, means) if mean is None
        ]:
            log.warning(
                "columns %s have no value to learn from and will stay missing",
                empty_columns,
            )
        points = df.select(
            column(self.id_column).cast("bigint").alias("id"),
            feature_vector(self.columns).alias("vector"),
        )
        donors = NeighborIndex.build(points, self.k, len(self.columns))
        return ImputerModel(list(self.columns), donors, means, self.exact)
