"""Queries that split labelled rows and measure how splits affect model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import TIE_DECIMALS, is_binary_label
from foldwise.operators import metrics, splits
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.plans.preparation import PASSENGERS
from foldwise.queries import sql_parts as sql
from foldwise.sources.tables import MATRIX_COLUMNS, MATRIX_FEATURES, read_table
from foldwise.tuning.seeds import rate_split_seeds

FOLD_SEED = 1


def _read_passengers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "passengers").select(
        "passenger_id", "survived", *columns
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled passengers 80/20 with exact stratification by class."""
    passengers = _read_passengers(spark, folder)
    return splits.stratified_split(
        passengers, "survived", "passenger_id", PASSENGERS.seed
    ).rows


PASSENGER_SPLIT_SQL = sql.split("passengers", "survived", "passenger_id", 107)
STRATIFIED_SPLIT_SQL = f"SELECT passenger_id, survived, side FROM {PASSENGER_SPLIT_SQL}"


def approx_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split passengers roughly 80/20, keeping assignments stable as the table grows."""
    passengers = _read_passengers(spark, folder)
    return splits.stable_split(passengers, "survived", "passenger_id", PASSENGERS.seed)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training rows to five stratified folds."""
    train_df = read_table(spark, folder, "matrix_train").select("row_id", "label")
    return splits.stratified_folds(train_df, "label", "row_id", FOLD_SEED)


STRATIFIED_FOLDS_SQL = f"""
SELECT row_id, label, ((place - 1) % 5)::INT AS fold_no
FROM {sql.shuffled("matrix_train", "label", "row_id", 1)}"""


def tail_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out the last 250 labelled passengers for validation."""
    labelled = _read_passengers(spark, folder).filter(is_binary_label("survived"))
    return splits.tail_holdout(labelled, "passenger_id", size=250)


TAIL_HOLDOUT_SQL = """
SELECT passenger_id, survived,
    if(row_number() OVER (ORDER BY passenger_id DESC) <= 250, 'validation', 'tune') AS side
FROM passengers WHERE survived IN (0, 1)"""


def find_split_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate seeds 1 to 199 and flag the one whose test/train F1 ratio is closest to the mean."""
    return rate_split_seeds(read_table(spark, folder, "matrix_train"), *MATRIX_COLUMNS)


_SEEDED_ROWS_SQL = "(SELECT row_id, label, seed::INT AS seed FROM matrix_train, range(1, 200) AS s(seed))"
FIND_SPLIT_SEED_SQL = f"""
WITH sides AS MATERIALIZED {sql.split(_SEEDED_ROWS_SQL, "label", "row_id", "seed", by="seed,")},
pairs AS MATERIALIZED (SELECT q.row_id AS row_id, d.row_id AS near_id, nearness
    FROM {sql.neighbors("matrix_train", "matrix_train", "row_id", MATRIX_FEATURES, 30, 2)}),
votes AS (SELECT seed, pairs.row_id, (list_avg(min_by(label, nearness, 5)) > 0.5)::INT AS predicted
    FROM pairs JOIN sides ON near_id = sides.row_id AND side = 'train' GROUP BY ALL),
judged AS (SELECT seed, side, 2 * sum(label * predicted) / nullif(sum(label + predicted), 0) AS f1
    FROM sides JOIN votes USING (seed, row_id) GROUP BY ALL),
ratios AS (SELECT seed, coalesce(max(f1) FILTER (side = 'train'), 0) AS train_f1,
    coalesce(max(f1) FILTER (side = 'test'), 0) AS test_f1,
    test_f1 / nullif(train_f1, 0) AS ratio FROM judged GROUP BY seed)
SELECT *, ratio IS NOT NULL
    AND row_number() OVER (ORDER BY abs(ratio - mean_ratio), seed) = 1 AS is_chosen
FROM ratios, (SELECT avg(ratio) AS mean_ratio FROM ratios)"""


def port_rate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out passengers by their port's survival rate and report metrics per threshold."""
    passengers = _read_passengers(spark, folder, "joined")
    split = splits.stratified_split(
        passengers, "survived", "passenger_id", PASSENGERS.seed
    )
    encoded = TargetEncoder("joined", "survived").fit(split.train).transform(split.test)
    scored = encoded.withColumn("score", F.round("joined", TIE_DECIMALS))
    return metrics.threshold_table(
        metrics.to_scored_frame(scored, "survived")
    ).selectExpr(
        "threshold", "tp + fp + fn + tn AS n_scored", "tp", "fp", *metrics.RATES
    )


PORT_RATE_BASELINE_SQL = f"""
WITH sides AS {PASSENGER_SPLIT_SQL},
train AS (FROM sides WHERE side = 'train'),
scored AS (SELECT survived AS label, round(code, 9) AS score
    FROM sides JOIN {sql.target_codes("train", "joined", "survived")} ON joined = category
    WHERE side = 'test')
SELECT threshold, tp + fp + fn + tn AS n_scored, * EXCLUDE (threshold, fn, tn)
FROM {sql.threshold_rates("scored")}"""


def cross_validate_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the target leakage caused by encoding ports before cross-validation."""
    passengers = _read_passengers(spark, folder, "joined")
    folds = splits.stratified_folds(passengers, "survived", "passenger_id", FOLD_SEED)
    return TargetEncoder("joined", "survived").leakage(folds)


CROSS_VALIDATE_ENCODING_SQL = f"""
WITH folds AS MATERIALIZED (SELECT joined, survived AS label, ((place - 1) % 5)::INT AS fold_no
    FROM {sql.shuffled("passengers", "survived", "passenger_id", 1)}),
fits AS (SELECT DISTINCT fold_no, unnest([false, true]) AS refitted FROM folds),
seen AS (SELECT fits.*, joined, label FROM fits, folds
    WHERE NOT refitted OR fits.fold_no != folds.fold_no),
overall AS (SELECT fold_no, refitted, avg(label) AS p FROM seen GROUP BY ALL),
ports AS (SELECT fold_no, refitted, joined, avg(label) AS r,
    1 / (1 + exp((20 - count(*)) / 10)) AS w FROM seen GROUP BY ALL),
scored AS (SELECT fold_no, refitted, label, round(coalesce(w * r + (1 - w) * p, p), 9) AS score
    FROM folds JOIN overall USING (fold_no) LEFT JOIN ports USING (fold_no, refitted, joined))
SELECT group_key[1] AS fold_no, max(n_positive + n_negative) AS n_rows,
    max(auc) FILTER (NOT group_key[2]) AS auc_shared, max(auc) FILTER (group_key[2]) AS auc_refitted
FROM {sql.auc("scored", "(fold_no, refitted)")} GROUP BY 1"""
