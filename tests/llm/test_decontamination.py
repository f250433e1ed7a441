"""Decontamination tests with injected benchmark overlaps. The questions are synthetic."""

import re

from foldwise.llm import bloom, queries
from foldwise.llm.decontamination import Decontamination
from foldwise.llm.tables import SCHEMAS
from foldwise.session import create_local_dataframe
from tests.helpers import read_pandas, collect_rows, to_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {p} meets {b} there. {b} has walked {y} {unit} more "
    "than that. How far did {c} and {b} walk in all, if the first trip was {z} long?"
)
ORIGINAL_VALUES = dict(
    a="Alice", b="Bob", c="Alice", p="she", x=5, y=12, z=5, unit="miles"
)
VARIANT_VALUES = dict(
    a="Tomás", b="Wei", c="Tomás", p="he", x="1,250", y="two", z="1,250", unit="km"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)


def _make_benchmark(spark, *texts):
    return create_local_dataframe(spark, enumerate(texts), SCHEMAS["benchmark"])


def test_classifies_each_overlap_kind(spark, either_join):
    cases = [
        (BENCHMARK_ITEM, "verbatim"),
        (BENCHMARK_ITEM.upper().replace(" ", " |\n"), "verbatim"),
        (BENCHMARK_ITEM.title(), "verbatim"),
        (" ".join(BENCHMARK_ITEM.split()[4:18]), "verbatim"),
        (QUESTION_TEMPLATE.format(**VARIANT_VALUES), "reparameterised"),
        (
            QUESTION_TEMPLATE.format(**VARIANT_VALUES).replace("How far", "So how far"),
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format(**VARIANT_VALUES)
            + QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"y": 3}),
            "reparameterised",
        ),
        (QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"c": "Nadia"}), "inconsistent"),
        (QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"b": "Tomás"}), "inconsistent"),
        (QUESTION_TEMPLATE.format(**VARIANT_VALUES | {"z": 77}), "inconsistent"),
        (" ".join(BENCHMARK_ITEM.split()[4:13]), "partial"),
        (
            QUESTION_TEMPLATE.format(**dict.fromkeys(ORIGINAL_VALUES, "it")).replace(
                "first", "last"
            ),
            None,
        ),
    ]
    docs_df = documents(
        spark, [f"{prose(1, 30)} {text} {prose(2, 30)}" for text, _ in cases]
    )
    overlaps_df = Decontamination().overlaps(
        docs_df, _make_benchmark(spark, BENCHMARK_ITEM)
    )
    kinds = dict(collect_rows(overlaps_df.select("doc_id", "kind")))
    assert [kinds.get(n) for n in range(len(cases))] == [kind for _, kind in cases]


def test_handles_short_and_slot_only_items(spark):
    benchmark_df = _make_benchmark(
        spark, "What is 12 times 35?", "Yes.", None, "", "3 1 4 1 5 9 2 6 5 3"
    )
    texts = [
        "So: What is 7 times 8?",
        "Yes.",
        "3 1 4 1 5 9 2 6 5 3 5",
        "9 8 7 8 6 4 3 2 6 9",
    ]
    flags = collect_rows(
        Decontamination().flags(documents(spark, texts), benchmark_df), "doc_id"
    )
    unflagged = (False, False, [])
    assert [row[1:] for row in flags] == [
        (True, True, [0]),
        unflagged,
        (True, False, [4]),
        unflagged,
    ]


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_benchmark_item(
    spark, monkeypatch
):
    # A Bloom filter this small passes nearly every window, so the join must drop false positives.
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        f"{prose(0, 60_000)} {BENCHMARK_ITEM}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *range(10), 5, 5, 5, None, 99])
    )
    benchmark_df = create_local_dataframe(
        spark,
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (None, None)],
        SCHEMAS["benchmark"],
    )
    clean_df = Decontamination().clean(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(collect_rows(clean_df), key=repr) == sorted(
        collect_rows(docs_df)[:-3], key=repr
    )


def test_empty_benchmark_removes_nothing(spark):
    assert (
        Decontamination()
        .clean(documents(spark, [BENCHMARK_ITEM]), _make_benchmark(spark))
        .count()
        == 1
    )


def test_sample_corpus_contamination_matches_substring_search(spark, folder):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [
        (item_id, normalize(text))
        for item_id, text in read_pandas(folder, "benchmark").values
    ]
    texts = map(normalize, read_pandas(folder, "documents").text)
    expected = [[item_id for item_id, item in items if item in text] for text in texts]
    actual = to_pandas(queries.benchmark_contamination(spark, folder), "doc_id")
    assert (
        list(map(list, actual.item_ids)) == expected and actual.contaminated.sum() > 10
    )
