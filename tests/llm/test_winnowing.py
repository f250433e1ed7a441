"""Test winnowing against a sequential reference implementation and check its match guarantee."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from foldwise.llm.winnowing import (
    Winnowing,
    digest,
    match_first_occurrences,
    build_fingerprint_index,
    jaccard_similarity,
)
from foldwise.session import create_local_dataframe
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def _rolling_hashes(words: list[str], k: int) -> list[int]:
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    rolling_hash = 0
    kgram_hashes = []
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rolling_hash << 1 ^ word_hash ^ (word_hashes[i - k] << k if i >= k else 0)
        ) % 2**64
        kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    return kgram_hashes[min(k, len(words)) - 1 :]


def _select_fingerprints(hashes: list[int], window: int) -> list[tuple[int, int]]:
    selected_positions = set()
    for start in range(max(len(hashes) - window + 1, bool(hashes))):
        window_positions = range(start, min(start + window, len(hashes)))
        selected_positions.add(min(window_positions, key=lambda i: (hashes[i], -i)))
    return [(i, hashes[i]) for i in sorted(selected_positions)]


def _collect_fingerprints(spark, texts, winnowing=Winnowing()) -> list[list[tuple]]:
    df = documents(spark, texts).select("doc_id", winnowing.fingerprint(F.col("text")))
    return [list(map(tuple, fingerprints)) for _, fingerprints in sorted(df.collect())]


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (3, 9)])
def test_fingerprints_match_rolling_hash_reference(spark, k, window):
    texts = [*(prose(n, n) for n in (*range(12), 200, 60_000)), "la " * 40]
    expected = [
        _select_fingerprints(_rolling_hashes(text.split(), k), window) for text in texts
    ]
    assert _collect_fingerprints(spark, texts, Winnowing(k, window)) == expected


def test_selects_rightmost_hash_on_ties(spark):
    rng = random.Random(0)
    hash_lists = [[rng.randint(-1, 1) for _ in range(n)] for n in range(30)]
    df = create_local_dataframe(spark, zip(hash_lists), "hashes array<bigint>")
    actual = df.select(Winnowing().select(F.col("hashes"))).collect()
    assert [list(map(tuple, selected)) for (selected,) in actual] == [
        _select_fingerprints(hashes, 4) for hashes in hash_lists
    ]


def test_shared_passage_of_guaranteed_length_matches_at_correct_offset(spark):
    passages = [prose(("passage", n), 8, "bb") for n in range(40)]
    sources = [
        f"{prose(n, n)} {passage} {prose(-n, 9)}" for n, passage in enumerate(passages)
    ]
    copies = [
        f"{prose(n, 7, 'cc')}: {passage.upper()}!" for n, passage in enumerate(passages)
    ]
    short_overlap = " ".join(["да", *passages[0].split()[:4], "да"])
    docs = with_conflicting_columns(
        documents(spark, [*sources, *copies, short_overlap])
    )
    matches = (
        match_first_occurrences(build_fingerprint_index(docs))
        .filter("doc_id >= 40")
        .collect()
    )
    offsets = {
        (row.doc_id, row.source_id, row.source_position - row.position)
        for row in matches
    }
    assert offsets == {(40 + n, n, n - 7) for n in range(40)}


def test_handles_edge_case_texts_and_empty_input(spark):
    counts = [
        len(fingerprints)
        for fingerprints in _collect_fingerprints(spark, EDGE_CASE_TEXTS)
    ]
    assert counts[:6] == [0, 0, 0, 1, 1, 1] and counts[7] >= 3
    assert match_first_occurrences(
        build_fingerprint_index(documents(spark, []))
    ).isEmpty()


def test_jaccard_similarity_and_digest(spark):
    text_a, text_b = prose("a", 300), prose("b", 300)
    pairs = [
        (text_a, text_a.title()),
        (None, ""),
        (text_a, text_b),
        (text_a, None),
        (text_a, f"{text_a} {text_b}"),
    ]
    df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints_df = df.select(
        *(Winnowing().fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    comparison_df = fingerprints_df.select(
        jaccard_similarity(fingerprints_df.a, fingerprints_df.b),
        digest(fingerprints_df.a) == digest(fingerprints_df.b),
    )
    expected = [
        (1, True),
        (1, True),
        (0, False),
        (0, False),
        (pytest.approx(0.5, abs=0.08), False),
    ]
    assert collect_rows(comparison_df) == expected


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, folder):
    plan = get_physical_plan(
        build_fingerprint_index(spark.read.parquet(f"{folder}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
