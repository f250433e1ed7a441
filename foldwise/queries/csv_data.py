"""Queries that read and write CSV text."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.columns import RenameColumns
from foldwise.plans.preparation import PASSENGER_CSV_LAYOUT, SHEET_COLUMNS, SHEET_SCHEMA
from foldwise.session import new_scratch_path
from foldwise.sources.csv_files import export_csv, read_export
from foldwise.sources.csv_lines import infer_types
from foldwise.sources.tables import read_table

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_SPLIT_LINES_SQL = rf"""(SELECT *, first(fields) OVER file AS header,
        row_number() OVER file > 1 AS is_data
    FROM (SELECT line_id, file_name, if(regexp_full_match(text || ',', '(?:{_FIELD_PATTERN},)+'),
            [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text || ',', '{_FIELD_PATTERN},', 1)], NULL) AS fields
        FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM passenger_lines)
        WHERE text != '')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id))"""


def passenger_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load passenger CSV text into a typed table, quarantining malformed lines."""
    lines = read_table(spark, folder, "passenger_lines")
    return PASSENGER_CSV_LAYOUT.publish(lines, new_scratch_path(spark, "ingest"))


PASSENGER_CSV_INGEST_SQL = f"""
WITH named AS (
    SELECT *, [if(fields[place] IN {_NULL_TOKENS}, NULL, fields[place]) FOR place IN
        [list_position(header, name)
            FOR name IN ['Age', 'Gender', 'Class', 'Joined', 'Married', 'Fare', 'Survived']]] AS v
    FROM {_SPLIT_LINES_SQL} WHERE is_data),
judged AS (
    SELECT line_id, file_name, CASE
        WHEN list_sort(header) IS DISTINCT FROM
            ['Age', 'Class', 'Fare', 'Gender', 'Joined', 'Married', 'Survived'] THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM 7 THEN 'bad_record'
        WHEN NOT list_bool_and([regexp_full_match(text, {_DECIMAL_PATTERN}) FOR text IN [v[1], v[5], v[6]]])
            THEN 'bad_number'
        WHEN v[7] NOT IN ('0', '1') THEN 'bad_label' ELSE 'ok' END AS status,
        if(status = 'ok', v, NULL) AS good
    FROM named)
SELECT line_id, file_name, status, good[1]::DOUBLE AS age, good[2] AS gender,
    good[3] AS travel_class, good[4] AS joined, good[5]::DOUBLE AS married,
    good[6]::DOUBLE AS fare, good[7]::INT AS survived
FROM judged"""


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types, showing where a non-numeric value forces a string type."""
    return infer_types(read_table(spark, folder, "passenger_lines"))


CSV_TYPE_INFERENCE_SQL = rf"""
WITH cells AS (
    SELECT file_name, is_data, unnest(header) AS column_name, unnest(fields) AS field,
        generate_subscripts(header, 1)::INT AS column_no
    FROM {_SPLIT_LINES_SQL} WHERE len(fields) = len(header)),
counts AS (
    SELECT file_name, column_no, column_name,
        count_if(is_data AND field NOT IN {_NULL_TOKENS})::BIGINT AS n_values,
        count_if(is_data AND field IN {_NULL_TOKENS})::BIGINT AS n_missing,
        count_if(is_data AND regexp_full_match(field, {_DECIMAL_PATTERN})) AS n_decimal,
        count_if(is_data AND regexp_full_match(field, ' *[+-]?\d+ *')
            AND try_cast(field AS BIGINT) IS NOT NULL) AS n_whole
    FROM cells GROUP BY ALL)
SELECT file_name, column_no, column_name,
    CASE WHEN n_values > 0 AND n_missing = 0 AND n_whole = n_values THEN 'bigint'
        WHEN n_decimal = n_values THEN 'double' ELSE 'string' END AS inferred_type,
    n_values, n_missing
FROM counts"""


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customer table as CSV with its original headers, and read it back."""
    output = new_scratch_path(spark, "sheet")
    to_headers = RenameColumns({name: header for header, name in SHEET_COLUMNS.items()})
    export_csv(to_headers.transform(read_table(spark, folder, "app_customers")), output)
    return RenameColumns(SHEET_COLUMNS).transform(
        read_export(spark, output, SHEET_SCHEMA)
    )


CSV_ROUND_TRIP_SQL = f"""
SELECT entry_id, customer_id, if(os IN {_NULL_TOKENS}, NULL, os) AS os,
    if(isp IN {_NULL_TOKENS}, NULL, isp) AS isp,
    if(experience_level IN {_NULL_TOKENS}, NULL, experience_level) AS experience_level,
    if(gender IN {_NULL_TOKENS}, NULL, gender) AS gender, if(isnan(age), NULL, age) AS age,
    if(isnan(time_spent), NULL, time_spent) AS time_spent, rating
FROM app_customers"""
