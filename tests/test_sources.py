"""Tests for CSV I/O, result publishing and the shared folder."""

import math
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from foldwise.plans.preparation import PASSENGER_CSV_LAYOUT
from foldwise.plans.reports import report_thresholds
from foldwise.session import create_local_dataframe, get_shared_folder
from foldwise.sources.csv_files import export_csv, read_csv, read_export
from foldwise.sources.csv_lines import read_lines
from foldwise.sources.published import latest, publishing
from tests.helpers import collect_rows, collect_column


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("whole,gap,the text,none\r\n1,1,2.5,\r\n")
    (tmp_path / "b.csv").write_text(
        'whole,gap,the text,none\n-2,NA,"one\n""two""",null\n'
    )
    df = read_csv(spark, str(tmp_path), row_id="id")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert collect_rows(df, "id") == [
        (1, 1, 1.0, "2.5", None),
        (2, -2, None, 'one\n"two"', None),
    ]


def test_explicit_schema_matches_by_name_and_rejects_invalid_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\nmany,-inf\n")
    assert collect_rows(read_csv(spark, str(tmp_path), "a double, b string")) == [
        (-math.inf, "many")
    ]
    with pytest.raises(PySparkException, match="'b' must be int but holds many"):
        read_csv(spark, str(tmp_path), "b int").collect()
    with pytest.raises(ValueError, match="unknown columns"):
        read_csv(spark, str(tmp_path), "c int")


def test_export_replaces_previous_version_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_csv(spark.range(5), str(tmp_path))
    folder = export_csv(spark.range(2), str(tmp_path))
    assert folder == str(tmp_path / (tmp_path / "_CURRENT").read_text())
    assert spark.read.csv(folder, header=True).count() == 2
    assert collect_column(read_export(spark, str(tmp_path)), "id") == [0, 1]
    assert (tmp_path / "notes.txt").exists()


def test_export_round_trips_arbitrary_strings_and_numbers(spark, tmp_path):
    # The garbled strings are synthetic test data.
    rng, fragments = random.Random(0), [
        *'a ,"\\\n\r\t#\0\x1a\x85\ufeff\u2028\uffff',
        "🚢",
        '""',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5000)]
    rows = [(text, n, math.exp(rng.uniform(-740, 700))) for n, text in enumerate(texts)]
    schema = "text string, id int, number double"
    export_csv(create_local_dataframe(spark, rows, schema), str(tmp_path))
    assert collect_rows(read_export(spark, str(tmp_path), schema), "id") == rows


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        latest(spark, str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), publishing(spark, str(tmp_path)) as folder:
        spark.range(9).write.csv(folder)
        raise KeyboardInterrupt
    assert collect_rows(read_export(spark, str(tmp_path))) == [(0,)]


def test_writes_one_sorted_threshold_file_per_model(spark, tmp_path):
    schema = "model_name string, label int, score double"
    report_thresholds(
        create_local_dataframe(spark, [("old", 1, 0.5)], schema), str(tmp_path)
    )
    model_names = ["a/b", "A/b", "a b", "", "é" * 999]
    scored_df = create_local_dataframe(
        spark, [(name, 1, 0.5) for name in model_names], schema
    )
    report_thresholds(scored_df, str(tmp_path), thresholds=[0.9, 0.1, 0.5])
    csv_paths = Path(urlparse(latest(spark, str(tmp_path))).path).glob("*/*.csv")
    tables = [pd.read_csv(path, keep_default_na=False) for path in csv_paths]
    assert sorted(table.model_name[0] for table in tables) == sorted(model_names)
    for table in tables:
        assert list(table) == [
            "model_name",
            "threshold",
            "precision",
            "recall",
            "f1",
            "accuracy",
        ]
        assert list(table.threshold) == [0.1, 0.5, 0.9]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    texts = [f"line {n}" for n in range(500)]
    (tmp_path / "a.csv").write_text("\n".join(texts[:490]))
    (tmp_path / "b.csv").write_text("\n".join(texts[490:]))
    configure("spark.sql.files.maxPartitionBytes", "400")
    lines = read_lines(spark, str(tmp_path))
    assert collect_rows(lines.drop("file_name"), "line_id") == list(
        enumerate(texts, start=1)
    )


def test_ingestion_is_idempotent(spark, tmp_path):
    # The truncated line is synthetic test data.
    source = tmp_path / "list.csv"
    output = str(tmp_path / "out")
    source.write_text(
        "Age,Gender,Class,Joined,Married,Fare,Survived\n3,Male,C1,Ash,0,9,1\n3,Ma\n"
    )
    runs = [
        PASSENGER_CSV_LAYOUT.publish(read_lines(spark, str(source)), output)
        for _ in range(2)
    ]
    assert collect_rows(runs[0], "line_id") == collect_rows(runs[1], "line_id")
    (bad_row,) = PASSENGER_CSV_LAYOUT.quarantine(spark, latest(spark, output)).collect()
    assert (bad_row.file_name, bad_row.line_text, bad_row.status) == (
        f"file:{source}",
        "3,Ma",
        "bad_record",
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
