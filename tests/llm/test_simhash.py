"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
import xxhash

from foldwise.llm import hamming_grid, queries
from foldwise.llm.components import connected_components
from foldwise.llm.simhash import drop_near_duplicates, group_near_duplicates
from foldwise.session import create_local_dataframe
from tests.helpers import read_pandas, collect_rows, to_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def _reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(
    fingerprints: np.ndarray, ids: np.ndarray, max_distance: int
) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        min_ids := np.where(adjacency, ids, ids.max()).min(axis=1), ids
    ):
        ids = min_ids
    return ids


def _make_clustered_fingerprints(n_fingerprints: int, max_flips: int) -> np.ndarray:
    """Generate fingerprints by random bit-flip walks, with a third clustered around one value."""
    rng = np.random.default_rng(n_fingerprints)
    fingerprints = rng.integers(0, 2**64, n_fingerprints, np.uint64)
    for i in range(1, n_fingerprints):
        bits = rng.choice(
            64 if i % 3 else 14, rng.integers(1, max_flips + 1), replace=False
        )
        if i % 50:
            fingerprints[i] = fingerprints[max(i - 3, 0) if i % 3 else 0] ^ sum(
                1 << int(b) for b in bits
            )
    return np.unique(fingerprints)


def test_sample_corpus_groups_match_brute_force(spark, folder):
    docs = read_pandas(folder, "documents")
    fingerprints = np.array([_reference_simhash(text) for text in docs.text], np.uint64)
    actual = to_pandas(queries.simhash_groups(spark, folder), "doc_id")
    assert list(actual.fingerprint) == [f"{value:016x}" for value in fingerprints]
    np.testing.assert_array_equal(
        actual.component_id, _connected_components(fingerprints, docs.doc_id.values, 3)
    )


def test_groups_edge_case_and_long_texts(spark):
    long_text = prose("long", 400_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} and an end", long_text.upper()]
    actual = to_pandas(
        group_near_duplicates(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
    )
    assert actual.fingerprint.values.view(np.uint64).tolist() == list(
        map(_reference_simhash, texts)
    )
    assert list(actual.component_id) == [
        0,
        0,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        *[len(EDGE_CASE_TEXTS)] * 3,
    ]


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "occupancy"),
    [(3, 2, 256), (3, 2, 1e-4), (5, 8, 256)],
)
def test_hamming_grid_components_match_brute_force(
    spark, configure, monkeypatch, max_distance, segment_bits, occupancy
):
    monkeypatch.setattr(hamming_grid, "CELL_OCCUPANCY", occupancy)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    fingerprints = _make_clustered_fingerprints(900, max_distance + 1)
    signed_fingerprints = fingerprints.view(np.int64)
    df = create_local_dataframe(
        spark, zip(signed_fingerprints.tolist()), "fingerprint bigint"
    )
    edges_df = hamming_grid.find_near_duplicate_edges(
        df, max_distance, segment_bits, block_size=16
    )
    roots = dict(collect_rows(connected_components(edges_df)))
    actual = [roots.get(value, value) for value in signed_fingerprints.tolist()]
    assert (
        actual
        == _connected_components(
            fingerprints, signed_fingerprints, max_distance
        ).tolist()
    )


@pytest.mark.parametrize("segment_bits", [2, 16])
def test_segment_counts_are_unary_encoded(spark, segment_bits):
    values = [0, -1, -(2**63), 0x0123456789ABCDEF]
    df = create_local_dataframe(spark, zip(values), "bits bigint")
    points = df.select(
        hamming_grid.encode_segment_counts("bits", segment_bits)
    ).collect()
    for value, (point,) in zip(values, points):
        for offset in range(0, 64, segment_bits):
            n_set_bits = ((value >> offset) % 2**segment_bits).bit_count()
            assert (point >> offset) % 2**segment_bits == 2**n_set_bits - 1


def test_skewed_cell_is_split_into_small_tiles(spark):
    skewed_df = spark.range(2000).selectExpr(
        "id AS fingerprint", "0L AS point", "7L AS cell"
    )
    tile_sizes = (
        hamming_grid._assign_tiles(skewed_df, block_size=200)
        .groupBy("tile")
        .count()
        .collect()
    )
    assert len(tile_sizes) == 55 and max(size for _, size in tile_sizes) < 500


def test_connected_components_of_path_and_star_graphs(spark, no_broadcast):
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ]
    actual = dict(
        collect_rows(
            connected_components(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (prose(seed, 50) for seed in "abcd")
    rows = [
        (None, a),
        (7, a),
        (9, a),
        (1, b),
        (1, b),
        (1, c),
        (None, d),
        (None, d),
        (3, None),
    ]
    ids, texts = zip(*rows, (4, ""))
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(7, a), (1, b), (1, c), (None, d), (3, None)]
    assert sorted(
        collect_rows(deduplicated_df.select("doc_id", "text")), key=repr
    ) == sorted(expected, key=repr)
