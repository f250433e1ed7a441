"""Preprocess raw data into imputed, numeric train and test sets, fitting on the train set only."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.checks import is_numeric, require_columns, require_numeric
from foldwise.functions.values import column, quoted
from foldwise.operators.columns import DropColumns, RenameColumns, first_of_duplicates
from foldwise.operators.imputing import KnnImputer
from foldwise.operators.mapping import MapValues, audit_mappings, log_audit_findings
from foldwise.operators.one_hot import OneHot
from foldwise.operators.scaling import ClipAndScale
from foldwise.operators.splits import Split, stratified_split
from foldwise.operators.stages import Chain, FittedChain, Learner, ParallelSteps
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.plans.outputs import Outputs, job_outputs
from foldwise.session import run_concurrently, case_sensitive_if_needed, stored
from foldwise.sources import files
from foldwise.sources.csv_files import read_csv
from foldwise.sources.csv_lines import Field, CsvLayout, read_lines

Source = str | DataFrame
"""A path to CSV or Parquet files, or an existing DataFrame."""

# Encodings for the binary and ordinal categorical columns.
GENDER_CODES = {"Male": 0, "Female": 1}
CLASS_CODES = {"Crew": 0, "C3": 1, "C2": 2, "C1": 3}
OS_CODES = {"Android": 0, "iOS": 1}
EXPERIENCE_CODES = {"low": 0, "medium": 1, "high": 2}

PASSENGER_CODES = {"gender": GENDER_CODES, "travel_class": CLASS_CODES}
CUSTOMER_CODES = {
    "os": OS_CODES,
    "experience_level": EXPERIENCE_CODES,
    "gender": GENDER_CODES,
}

PASSENGER_CSV_LAYOUT = CsvLayout(
    [
        Field("Age", "age", "number"),
        Field("Gender", "gender", "text"),
        Field("Class", "travel_class", "text"),
        Field("Joined", "joined", "text"),
        Field("Married", "married", "number"),
        Field("Fare", "fare", "number"),
        Field("Survived", "survived", "label"),
    ]
)

# Maps each customer sheet header to its column name and data type.
CUSTOMER_SHEET_FIELDS = {
    "Entry": ("entry_id", "bigint"),
    "ID": ("customer_id", "bigint"),
    "OS": ("os", "string"),
    "ISP": ("isp", "string"),
    "Experience Level": ("experience_level", "string"),
    "Gender": ("gender", "string"),
    "Age": ("age", "double"),
    "Time Spent": ("time_spent", "double"),
    "Rating": ("rating", "int"),
}
SHEET_COLUMNS = {header: name for header, (name, _) in CUSTOMER_SHEET_FIELDS.items()}
SHEET_SCHEMA = ", ".join(
    f"`{header}` {dtype}" for header, (_, dtype) in CUSTOMER_SHEET_FIELDS.items()
)


@dataclass
class PreparedData(Split):
    """The preprocessed train and test sets. ``features`` excludes all-null columns."""

    preparation: FittedChain
    features: Sequence[str]
    label: str
    id_column: str

    @property
    def columns(self) -> tuple[Sequence[str], str, str]:
        """The features, label and ID column: the first three arguments of every classifier."""
        return self.features, self.label, self.id_column


@dataclass(frozen=True)
class Recipe:
    """Config for loading, splitting and preprocessing data. Customize with ``dataclasses.replace``.

    ``load`` receives the session, the source, a directory for any files it writes, and the recipe.
    ``steps`` receives the recipe with ``features`` resolved against the input schema.

    ``features`` lists the raw columns to use (default: all); ``optional_features`` are added when
    present in the input. The label is always excluded. Classifiers receive every feature column
    output by the fitted steps. ``codes`` holds the value mappings to audit against the train set.
    """

    load: Callable[[SparkSession, Source, str, "Recipe"], DataFrame]
    steps: Callable[["Recipe"], Learner]
    label: str
    id_column: str
    seed: int
    test_share: float = 0.2
    features: Sequence[str] = ()
    optional_features: Sequence[str] = ()
    codes: Mapping[str, dict] = field(default_factory=dict)
    multi_line: bool = True
    """Whether CSV fields may span lines. If disabled, a large file can be split across tasks."""

    def prepare(
        self, spark: SparkSession, source: Source, outputs: Outputs
    ) -> PreparedData:
        """Split the data, fit the steps on the train set, and write both sets to ``prepared``.

        The source is scanned twice to compute the split and once to persist it. All later steps
        read the persisted copy.
        """
        raw_df = self.load(spark, source, f"{outputs.folder}/input", self)
        recipe = self._fitted_to(raw_df)
        id_column, label = recipe.id_column, recipe.label
        raw_df = raw_df.select(*map(column, [id_column, *recipe.features, label]))
        split = stratified_split(raw_df, label, id_column, self.seed, self.test_share)
        split.rows = stored(split.rows, "split")
        outputs.note(
            n_train=split.n_train, n_test=split.n_test, n_unlabelled=split.n_unlabelled
        )
        jobs = [recipe.steps(recipe).fit, partial(recipe._audit, outputs)]
        pipeline, _ = run_concurrently(spark, lambda job: job(split.train), jobs)

        df = pipeline.transform(split.rows)
        if "side" not in df.columns:
            train, test = (
                pipeline.transform(subset) for subset in (split.train, split.test)
            )
            df = train.selectExpr("*", "'train' AS side").union(
                test.selectExpr("*", "'test'")
            )
        require_columns(df, [id_column, label], "the prepared table")
        features = [
            name for name in df.columns if name not in (id_column, "side", label)
        ]
        require_numeric(df, features, "the prepared table")
        _check_reserved_columns(df.columns, "score", "prediction")
        with case_sensitive_if_needed(df):
            df = df.select(*map(column, [id_column, "side", *features, label]))
            df = outputs.write_rows("prepared", df)
            non_null_counts = df.select(
                *[F.count(column(name)) for name in [*features, label]]
            ).first()
        features = [name for name, count in zip(features, non_null_counts) if count]
        split_counts = split.n_train, split.n_test, split.n_unlabelled
        return PreparedData(df, *split_counts, pipeline, features, label, id_column)

    def _fitted_to(self, df: DataFrame) -> "Recipe":
        label_matches = [
            name for name in df.columns if name.lower() == self.label.lower()
        ]
        label = label_matches[0] if len(label_matches) == 1 else self.label
        optional_cols = [name for name in self.optional_features if name in df.columns]
        candidate_cols = [*self.features, *optional_cols] or df.columns
        features = [
            name for name in candidate_cols if name not in (self.id_column, label)
        ]
        required_cols = [self.id_column, *features, label]
        require_columns(df, required_cols, "Recipe")
        _check_reserved_columns(required_cols, "side")
        codes = {
            name: mapping for name, mapping in self.codes.items() if name in features
        }
        return replace(
            self, label=label, features=features, optional_features=(), codes=codes
        )

    def _audit(self, outputs: Outputs, train: DataFrame) -> None:
        if self.codes:
            findings = outputs.write_rows(
                "mapping_audit", audit_mappings(train, self.codes)
            )
            outputs.note(n_audit_findings=log_audit_findings(findings))


def _check_reserved_columns(columns: Sequence[str], *reserved: str) -> None:
    if conflicts := [name for name in columns if name.lower() in reserved]:
        raise ValueError(
            f"Recipe: the job adds columns named {conflicts} itself; rename yours"
        )


def _is_csv(spark: SparkSession, path: str) -> bool:
    basename = path.rstrip("/").rpartition("/")[2]
    return ".csv" in basename or files.any_matches(spark, f"{path}/*.csv*")


def _normalize_column_names(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    renames = {header: name for header, name in mapping.items() if header in df.columns}
    return RenameColumns(renames).transform(df)


def _build_passenger_layout(label: str) -> CsvLayout:
    """Return the passenger CSV layout. An unrecognized ``label`` replaces the last field."""
    fields = PASSENGER_CSV_LAYOUT.fields
    if any(label.lower() in (f.header.lower(), f.column) for f in fields):
        return PASSENGER_CSV_LAYOUT
    return CsvLayout([*fields[:-1], Field(label, label, "label", any_case=True)])


def load_passengers(
    spark: SparkSession, source: Source, folder: str, recipe: Recipe
) -> DataFrame:
    """Load passengers from a typed table or from CSV text, quarantining malformed CSV lines."""
    if isinstance(source, str):
        source = (
            read_lines(spark, source)
            if _is_csv(spark, source)
            else spark.read.parquet(source)
        )
    if "line_text" not in source.columns:
        return _normalize_column_names(
            source, {f.header: f.column for f in PASSENGER_CSV_LAYOUT.fields}
        )
    layout = _build_passenger_layout(recipe.label)
    layout.ingest(source, folder)
    return (
        layout.rows(spark, folder)
        .drop("file_name")
        .withColumnRenamed("line_id", "passenger_id")
    )


def load_customers(
    spark: SparkSession, source: Source, folder: str, recipe: Recipe
) -> DataFrame:
    """Load the customer sheet, drop ``customer_id`` and deduplicate the entries."""
    if isinstance(source, str) and _is_csv(spark, source):
        last_header = (
            "Rating" if recipe.label.lower() in SHEET_COLUMNS.values() else recipe.label
        )
        schema = SHEET_SCHEMA.replace("`Rating`", quoted(last_header))
        source = read_csv(spark, source, schema, "Entry", recipe.multi_line)
    elif isinstance(source, str):
        source = spark.read.parquet(source)
    entries = DropColumns("customer_id").transform(
        _normalize_column_names(source, SHEET_COLUMNS)
    )
    return Outputs(folder).write_rows("rows", first_of_duplicates(entries, "entry_id"))


def load_any(
    spark: SparkSession, source: Source, folder: str, recipe: Recipe
) -> DataFrame:
    """Load any source. For CSV, infer the schema and generate the ID column if it is missing."""
    if not isinstance(source, str):
        return source
    if _is_csv(spark, source):
        return read_csv(
            spark, source, row_id=recipe.id_column, multi_line=recipe.multi_line
        )
    return spark.read.parquet(source)


def build_custom_recipe(
    id_column: str,
    label: str,
    stages: Sequence[tuple[str, Transformer | Estimator]] = (),
    seed: int = 1,
    test_fraction: float = 0.2,
) -> Recipe:
    """Build a recipe for any dataset. The named ``stages`` must output only numeric features."""
    return Recipe(
        load_any, lambda _: Chain(stages), label, id_column, seed, test_fraction
    )


def _build_standard_steps(
    recipe: Recipe, category_col: str, numeric_cols: Sequence[str], fence: str
) -> Chain:
    steps = [("map", MapValues(dict(recipe.codes), unmapped="null"))]
    if numeric_cols := [name for name in numeric_cols if name in recipe.features]:
        steps.append(("clip_and_scale", ClipAndScale(numeric_cols, fence)))
    if category_col in recipe.features:
        steps.append(("encode", TargetEncoder(category_col, recipe.label)))
    imputer = KnnImputer(recipe.features, recipe.id_column)
    return Chain([("to_numbers", ParallelSteps(steps)), ("impute", imputer)])


def passenger_steps(recipe: Recipe) -> Chain:
    return _build_standard_steps(recipe, "joined", ["age", "fare"], "outer")


def customer_steps(recipe: Recipe) -> Chain:
    return _build_standard_steps(recipe, "isp", ["age", "time_spent"], "inner")


def provider_indicator_steps(recipe: Recipe) -> Chain:
    """Build ``customer_steps`` without ``isp``, then one-hot encode ``isp`` as the final step."""
    without_isp = replace(
        recipe, features=[name for name in recipe.features if name != "isp"]
    )
    return Chain([*customer_steps(without_isp).steps, ("indicators", OneHot("isp"))])


@dataclass
class StepsByType(Learner):
    """Default preprocessing for any schema: impute numeric features and one-hot encode the rest."""

    features: Sequence[str]
    id_column: str

    def _fit(self, df: DataFrame) -> FittedChain:
        numeric_cols = [name for name in self.features if is_numeric(df, name)]
        steps = (
            [("impute", KnnImputer(numeric_cols, self.id_column))]
            if numeric_cols
            else []
        )
        steps += [
            (f"encode {name}", OneHot(name))
            for name in self.features
            if name not in numeric_cols
        ]
        return Chain(steps).fit(df)


PASSENGERS = Recipe(
    load_passengers,
    passenger_steps,
    label="survived",
    id_column="passenger_id",
    seed=107,
    features=("age", "gender", "travel_class", "joined", "married", "fare"),
    optional_features=("survived",),
    codes=PASSENGER_CODES,
)
CUSTOMERS = Recipe(
    load_customers,
    customer_steps,
    label="rating",
    id_column="entry_id",
    seed=113,
    features=("os", "isp", "experience_level", "gender", "age", "time_spent"),
    optional_features=("rating",),
    codes=CUSTOMER_CODES,
)
CUSTOMERS_BY_PROVIDER = replace(CUSTOMERS, steps=provider_indicator_steps)
ANY_TABLE = Recipe(
    load_any,
    lambda recipe: StepsByType(recipe.features, recipe.id_column),
    label="label",
    id_column="row_id",
    seed=1,
)


def set_up(
    spark: SparkSession, source: Source, output: str, recipe: Recipe = PASSENGERS
) -> DataFrame:
    """Publish the preprocessed train and test sets, and the fitted pipeline for use on new data."""
    with job_outputs(spark, output) as outputs:
        data = recipe.prepare(spark, source, outputs)
        outputs.keep("preparation", data.preparation)
    return data.rows


def publish_encoded(df: DataFrame, encoder: Estimator, output: str) -> Transformer:
    """Fit an encoder, publish it with the ``encoded`` table, and return the fitted encoder."""
    with job_outputs(df.sparkSession, output) as outputs:
        model = outputs.keep("encoder", encoder.fit(df))
        outputs.write_rows("encoded", model.transform(df))
    return model
