"""Queries that reshape tables and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import columns
from foldwise.operators.mapping import MapValues, MapValuesByTable, audit_mappings
from foldwise.operators.one_hot import OneHot
from foldwise.operators.stages import FunctionStage
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.plans.preparation import PASSENGER_CODES, publish_encoded
from foldwise.queries import sql_parts as sql
from foldwise.session import new_scratch_path
from foldwise.sources.tables import read_requests, read_table


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename four columns at once, one of them to another's old name, and drop the label."""
    renames = {
        "entry_id": "customer_id",
        "customer_id": "source_id",
        "experience_level": "experience",
        "time_spent": "minutes_spent",
    }
    renamed = columns.RenameColumns(renames).transform(
        read_table(spark, folder, "app_customers")
    )
    return columns.DropColumns("rating").transform(renamed)


RENAME_COLUMNS_SQL = """
SELECT c.entry_id AS customer_id, c.customer_id AS source_id, os, isp,
    experience_level AS experience, gender, age, time_spent AS minutes_spent
FROM app_customers AS c"""


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ``customer_id`` and deduplicate the rows, keeping the lowest ``entry_id`` per group."""
    customers = read_table(spark, folder, "app_customers")
    entries = columns.DropColumns("customer_id").transform(customers)
    return columns.first_of_duplicates(entries, "entry_id")


ENTRY_COUNTS_SQL = """
SELECT min(entry_id) AS entry_id, os, isp, experience_level, gender,
    if(isnan(age), NULL, age) AS age, if(isnan(time_spent), NULL, time_spent) AS time_spent,
    rating, count(*) AS n_copies
FROM app_customers GROUP BY 2, 3, 4, 5, 6, 7, 8"""
DROP_DUPLICATES_SQL = f"SELECT * EXCLUDE (n_copies) FROM ({ENTRY_COUNTS_SQL})"


def _assemble_labelled_features(passengers: DataFrame) -> DataFrame:
    assembled = columns.assemble_features(passengers, ["age", "married", "fare"])
    return assembled.selectExpr("passenger_id", "features", "survived AS label")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the numeric features into a vector, using a function wrapped as a pipeline stage."""
    return FunctionStage(_assemble_labelled_features).transform(
        read_table(spark, folder, "passengers")
    )


ASSEMBLE_FEATURES_SQL = """
SELECT passenger_id, [if(isnan(v), NULL, v) FOR v IN [age, married, fare]] AS features,
    survived AS label
FROM passengers"""


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    """Encode three columns with small dictionaries, leaving unmapped values unchanged."""
    mappings = {**PASSENGER_CODES, "married": {None: 0, 0: 1, 1: 2}}
    mapped = MapValues(mappings).transform(read_table(spark, folder, "passengers"))
    return mapped.select("passenger_id", *mappings)


MAP_VALUES_SQL = """
SELECT passenger_id,
    CASE gender WHEN 'Male' THEN '0' WHEN 'Female' THEN '1' ELSE gender END AS gender,
    CASE travel_class WHEN 'Crew' THEN '0' WHEN 'C3' THEN '1' WHEN 'C2' THEN '2'
        WHEN 'C1' THEN '3' ELSE travel_class END AS travel_class,
    CASE WHEN married IS NULL OR isnan(married) THEN 0 WHEN married IN (0, 1) THEN married + 1
        ELSE married END AS married
FROM passengers"""


def map_values_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace port names using a lookup table."""
    stage = MapValuesByTable(
        "joined", read_table(spark, folder, "port_map"), flag="was_mapped"
    )
    return stage.transform(
        read_table(spark, folder, "passengers").select("passenger_id", "joined")
    )


MAP_VALUES_BY_TABLE_SQL = """
SELECT passenger_id, if(port IS NULL, joined, mapped_to) AS joined, port IS NOT NULL AS was_mapped
FROM passengers LEFT JOIN port_map ON joined = port"""


def mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report unused mapping keys and unmapped values for each mapped column."""
    keys = {
        **PASSENGER_CODES,
        "joined": read_table(spark, folder, "port_map").select("port"),
    }
    return audit_mappings(read_table(spark, folder, "passengers"), keys)


MAPPING_AUDIT_SQL = f"""
WITH keys AS ({sql.PASSENGER_KEYS} UNION ALL SELECT 'joined', port FROM port_map),
found AS (SELECT column_name, item, count(*) AS n_rows FROM {sql.items("passengers")} GROUP BY ALL)
SELECT column_name, 'unmapped_value' AS issue, item, n_rows
FROM found ANTI JOIN keys USING (column_name, item)
UNION ALL SELECT column_name, 'unused_key', item, 0
FROM keys ANTI JOIN found USING (column_name, item)"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode travel class as an array, and also write the indicators as columns."""
    passengers = read_table(spark, folder, "passengers")
    model = publish_encoded(
        passengers, OneHot("travel_class"), new_scratch_path(spark, "one_hot")
    )
    indicators = model.indicator_list().alias("indicators")
    return model.locate(passengers).select("passenger_id", indicators, "hot_column")


ONE_HOT_SQL = """
SELECT passenger_id,
    [(category IS NOT DISTINCT FROM travel_class)::INT FOR category IN categories] AS indicators,
    'travel_class_' || travel_class AS hot_column
FROM passengers,
    (SELECT list_sort(list_distinct(list(travel_class))) AS categories FROM passengers)"""


def one_hot_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each request's port using the categories fitted on passengers.

    Drops the first category and adds an indicator for missing values.
    """
    encoder = OneHot("joined", with_missing=True, drop_first=True)
    model = encoder.fit(read_table(spark, folder, "passengers"))
    return model.locate(read_requests(spark, folder, "joined")).selectExpr(
        "request_id",
        f"{model.n_indicators}L AS n_indicators",
        "hot_index",
        "hot_column",
    )


ONE_HOT_NEW_ROWS_SQL = f"""
WITH indicators AS (
    SELECT joined AS port, row_number() OVER (ORDER BY joined NULLS LAST) - 1 AS hot_index,
        'joined_' || coalesce(joined, 'nan') AS hot_column
    FROM (SELECT joined FROM passengers WHERE joined > (SELECT min(joined) FROM passengers)
        UNION SELECT NULL))
SELECT request_id, (SELECT count(*) FROM indicators) AS n_indicators, hot_index, hot_column
FROM {sql.DISTINCT_REQUESTS} LEFT JOIN indicators ON joined IS NOT DISTINCT FROM port"""


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Target encode each request's port as the smoothed survival rate of that port's passengers."""
    model = TargetEncoder("joined", "survived").fit(
        read_table(spark, folder, "passengers")
    )
    return model.transform(read_requests(spark, folder, "joined")).toDF(
        "request_id", "joined_code"
    )


TARGET_ENCODE_SQL = f"""
WITH labelled AS (FROM passengers WHERE survived IN (0, 1))
SELECT request_id, code AS joined_code
FROM {sql.DISTINCT_REQUESTS} LEFT JOIN {sql.target_codes("labelled", "joined", "survived")}
    ON joined = category"""
