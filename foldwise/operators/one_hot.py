"""One-hot encoding. Categories are stored in a DataFrame, so cardinality is not limited."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_columns
from foldwise.functions.values import quoted, nan_to_null
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_row_number
from foldwise.operators.stages import Learner, Stage


@dataclass
class OneHotModel(Stage):
    """A fitted one-hot encoder. Unseen and dropped categories set no indicator."""

    column: str
    indicators: LookupTable
    with_missing: bool
    sparse: bool
    max_columns: int

    @property
    def n_indicators(self) -> int:
        return self.indicators.n_rows + self.with_missing

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the sparse encoding: the ``hot_index`` and ``hot_column`` of the active indicator."""
        require_columns(df, [self.column], "OneHot")
        keyed_df = df.withColumn("_category", nan_to_null(df, self.column))
        index = F.col("hot_index")
        suffix = F.col("_category").cast("string")
        if self.with_missing:
            missing_index = F.lit(self.n_indicators - 1)
            index = F.when(suffix.isNull(), missing_index).otherwise(index)
            suffix = F.coalesce(suffix, F.lit("nan"))
        name = F.when(index.isNotNull(), F.concat(F.lit(f"{self.column}_"), suffix))
        indexed_df = self.indicators.attach(keyed_df)
        return indexed_df.withColumns({"hot_index": index, "hot_column": name}).drop(
            "_category"
        )

    def indicator_list(self) -> Column:
        """Return all indicators as an array column, for use on the output of ``locate``."""
        zeros = f"array_repeat(0, {self.n_indicators})"
        return F.expr(f"transform({zeros}, (zero, place) -> int(place <=> hot_index))")

    def _transform(self, df: DataFrame) -> DataFrame:
        """Drop the input column and append the sparse encoding or one 0/1 column per indicator."""
        if self.sparse:
            renames = {
                f"hot_{part}": f"{self.column}_{part}" for part in ("index", "column")
            }
            return self.locate(df).drop(self.column).withColumnsRenamed(renames)
        if self.n_indicators > self.max_columns:
            raise ValueError(
                f"OneHot: {self.n_indicators} indicators of {self.column!r} are too many to be "
                "columns; set sparse or raise max_columns"
            )
        categories = self.indicators.frame.selectExpr(
            "hot_index", "string(_category)"
        ).collect()
        suffixes = [category for _, category in sorted(categories)] + [
            "nan"
        ] * self.with_missing
        passthrough_cols = [name for name in df.columns if name != self.column]
        # Indicator names may differ only by case, which Spark cannot resolve, so rename by position.
        temp_names = [
            n if n == self.column else f"_kept_{i}" for i, n in enumerate(df.columns)
        ]
        encoded_df = self.locate(df.toDF(*temp_names)).selectExpr(
            *[quoted(name) for name in temp_names if name != self.column],
            *[f"int(hot_index <=> {index})" for index in range(len(suffixes))],
        )
        return encoded_df.toDF(
            *passthrough_cols, *[f"{self.column}_{suffix}" for suffix in suffixes]
        )


@dataclass
class OneHot(Learner):
    """Fit one indicator, named ``<column>_<value>``, per category in sorted order.

    ``drop_first`` omits the first category. ``with_missing`` appends ``<column>_nan``.
    Transforming with more than ``max_columns`` indicators raises an error unless ``sparse`` is set,
    which outputs the active indicator's index and name as ``<column>_index`` and ``<column>_column``.

    Indicator names may differ only by case. Stages and studies handle this; to write or query such
    a DataFrame directly, do so within ``session.case_sensitive_if_needed``.
    """

    column: str
    with_missing: bool = False
    drop_first: bool = False
    sparse: bool = False
    max_columns: int = 10_000

    def _fit(self, df: DataFrame) -> OneHotModel:
        require_columns(df, [self.column], "OneHot")
        categories_df = df.select(nan_to_null(df, self.column).alias("_category"))
        indicators_df = (
            with_row_number(
                categories_df.dropna().distinct(), [F.col("_category")], "place"
            )
            .selectExpr("_category", f"place - {1 + self.drop_first} AS hot_index")
            .filter("hot_index >= 0")
        )
        lookup = LookupTable.of(indicators_df, ["_category"])
        return OneHotModel(
            self.column, lookup, self.with_missing, self.sparse, self.max_columns
        )
