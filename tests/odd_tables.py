"""Small test tables of edge-case values. All data, including the malformed CSV, is synthetic.

A third of each table's rows share the same values, IDs include very large and negative numbers,
and every table is split across several files.
"""

import math
import random
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources.tables import SCHEMAS

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, -3.5, 900.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NaN",
    "nan",
    "NA",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "🚢",
    " C1",
    "male",
]
EDGE_CASE_TEXTS += [
    'a,"b"',
    "line\nfeed",
    "lone\rreturn",
    "two\r\nends",
    "back\\slash\\",
]
EDGE_CASE_TEXTS += ["#", "x" * 5000]
EDGE_CASE_LABELS = [None, -1, 9]
HEADER = "Age,Gender,Class,Joined,Married,Fare,Survived"
EDGE_CASE_CSV_LINES = [
    "",
    "\r",
    " ",
    HEADER,
    ",,,,,,",
    '"",NA,"N/A",null,"NaN",,"1"',
    ' +.5 , Male ,C1,"Old ""Dock"", Pier",5.,1E-2,0\r',
    '1,Male,C1,"""",0,99999999999999999999,1',
    "1,Male,C1,Port,0,2,1\r\r",
    '1,Ma"le,C1,Port,0,2,1',
    '1,"Male"x,C1,Port,0,2,1',
    '1,"Male,C1,Port,0,2,1',
    "1,Male,C1,Port,0,2",
    "1,Male,C1,Port,0,2,1,",
    "inf,Male,C1,Port,0,2,1",
    "1d,Male,C1,Port,0,2,7",
    "1,Male,C1,Port, ,2,1",
    "1,Male,C1,Port,0,.,1",
    "1,Male,C1,Port,0,2,1.0",
    "1,Male,C1,Port,0,2, 1",
]


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_corrupt(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def make_number(high: int, decimals: int = 0):
        return maybe_corrupt(round(rng.uniform(0, high), decimals), EDGE_CASE_NUMBERS)

    def make_text(*choices: str):
        return maybe_corrupt(rng.choice(choices), EDGE_CASE_TEXTS)

    def make_label():
        return maybe_corrupt(rng.randint(0, 1), EDGE_CASE_LABELS)

    def make_timestamp():
        return datetime(
            2025, 3, rng.randint(1, 3), rng.choice([0, 23]), rng.choice([0, 59])
        )

    def make_passenger():
        categories = (
            make_text("Male", "Female"),
            make_text("Crew", "C3", "C1"),
            make_text("Ash", "Elm", "Oak", "Yew"),
        )
        return make_number(60), *categories, make_number(1), make_number(50, 1)

    def make_vector():
        return (*[rng.randint(-2, 2) / 10 for _ in range(6)],)

    def make_customer():
        categories = (
            make_text("Android", "iOS"),
            make_text("A", "B"),
            make_text("low", "high"),
            make_text("Male", "Female"),
        )
        return (
            rng.randint(1, 9),
            *categories,
            make_number(60),
            make_number(90, 1),
            make_label(),
        )

    def make_model_score():
        model = rng.choice(["a", "A", "é /x", "\uffee", "🚢"])
        score = maybe_corrupt(
            rng.choice([rng.random(), rng.randint(0, 20) / 20]), EDGE_CASE_NUMBERS
        )
        return (
            model,
            maybe_corrupt(rng.choice(ids[:40]), [None, 12345]),
            make_label(),
            score,
            make_timestamp(),
        )

    ids = [-(2**62), 2**62 + 1, 2**62 + 2, *range(-30, 3000, 3)]

    def make_skewed_rows(n_rows: int, row_factory) -> list[tuple]:
        shared_values = row_factory()
        return [
            (ids[n], *(row_factory() if n % 3 else shared_values))
            for n in range(n_rows)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=20) + rows[1:2] * (len(rows) // 2)

    def make_valid_csv_line() -> str:
        categories = [
            rng.choice(choices)
            for choices in (["Male", "Female"], ["C1", "C3"], ["Ash", "Elm"])
        ]
        return ",".join(
            map(str, [rng.randint(1, 60), *categories, *rng.choices([0, 1], k=3)])
        )

    csv_files = {
        "mixed.csv": [
            "",
            HEADER,
            *EDGE_CASE_CSV_LINES,
            *[make_valid_csv_line() for _ in range(120)],
        ],
        "moved é.csv": [
            '"Survived",Fare,Married,Joined,Class,Gender,Age\r',
            "1,2,0,Ash,C1,Male,9",
        ],
        "twice.csv": [
            "Age,Age,Class,Joined,Married,Fare,Survived",
            make_valid_csv_line(),
            "1",
        ],
        "broken.csv": ['"Age,Gender', make_valid_csv_line()],
        "empty.csv": [HEADER],
    }
    csv_lines = [
        (name, line) for name, file_lines in csv_files.items() for line in file_lines
    ]
    fold_scores = [
        (
            search_id,
            sample_index,
            20 << sample_index,
            f'{{"k": "{name}"}}',
            fold,
            maybe_corrupt(0.5, [0.7, *EDGE_CASE_NUMBERS]),
        )
        for search_id in range(12)
        for sample_index in range(search_id % 3 + 1)
        for name, fold in product(
            ["a", "B", "é", "\uffee", "🚢", "z"][: 6 >> sample_index], range(5)
        )
        if search_id < 8 or rng.random() < 0.9
    ]
    return {
        "passengers": [
            (*row, make_label()) for row in make_skewed_rows(400, make_passenger)
        ],
        "passenger_lines": [(3 * n - 9, *line) for n, line in enumerate(csv_lines)],
        "passenger_requests": add_duplicates(
            [
                (n, maybe_corrupt(n % 40, [None]), make_timestamp(), *features)
                for n, *features in make_skewed_rows(150, make_passenger)
            ]
        ),
        "port_map": [
            ("Ash", "Elm"),
            ("Elm", "Ash"),
            ("", None),
            ("é", "é"),
            ("Fir", "Oak"),
        ],
        "app_customers": make_skewed_rows(300, make_customer),
        "matrix_train": [
            (*row, rng.randint(0, 1)) for row in make_skewed_rows(150, make_vector)
        ],
        "matrix_test": [
            (*row, rng.randint(0, 1)) for row in make_skewed_rows(60, make_vector)
        ],
        "explain_requests": [(1, None), (2, ids[4]), (3, ids[4]), (4, 12345)],
        "regression_points": make_skewed_rows(
            450, lambda: (make_number(3, 2), make_number(5, 2))
        ),
        "model_scores": add_duplicates(make_skewed_rows(500, make_model_score))
        + [(7, "ones", None, 1, 0.5, make_timestamp())],
        "fold_scores": add_duplicates(fold_scores),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name, rows in _generate_edge_case_rows(rng).items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            records = [dict(zip(schema.names, row)) for row in rows[part::3]]
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(records, schema), path)
