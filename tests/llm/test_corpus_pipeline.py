"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from foldwise.llm.pieces import PieceModel
from foldwise.llm.tables import SCHEMAS
from foldwise.session import create_local_dataframe
from tests.helpers import collect_rows
from tests.llm.texts import documents, prose, with_conflicting_columns

BENCHMARK_ITEM = prose("item", 25, "bb")
LEAKED_SECRET = 'token = "5f1c9e07b3a24d68c0e7f95a1b3d8246e9c07a51"'


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict]:
    """Write the input tables and return their directory and the expected texts by document ID."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: f"{prose(n, 30)} {'zumble' * (n % 2)} {prose(-n, 30)}" for n in range(160)
    }
    texts |= {
        200: prose("copied", 5000),
        210: None,
        None: "no id",
        220: f"{prose('a', 9)} {LEAKED_SECRET}",
    }
    expected = {
        n: text or "" for n, text in texts.items() if "zumble" not in (text or "")
    }
    expected[220] = f'{prose("a", 9)} token = "[REDACTED]"'
    texts |= {
        201: texts[200],
        202: f"{texts[200]} more",
        211: "",
        230: f"{prose('b', 50)} {BENCHMARK_ITEM}",
    }
    tables = {
        "documents": documents(spark, [*texts.values(), texts[2]], [*texts, 2]),
        "labels": create_local_dataframe(
            spark, [(n, 1, n % 2) for n in range(140)], SCHEMAS["labels"]
        ),
        "benchmark": create_local_dataframe(
            spark, [(0, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), expected


def test_applies_every_stage_and_preserves_clean_documents(spark, corpus):
    data_dir, expected = corpus
    result_df = corpus_pipeline.run(spark, data_dir)
    decoded = collect_rows(
        result_df.select("doc_id", PieceModel.read(spark).decode(result_df.token_ids))
    )
    assert dict(decoded) == expected and len(decoded) == len(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_extra_columns(spark, corpus, name, stage):
    docs_df = with_conflicting_columns(documents(spark, []))
    result_df = stage(spark, docs_df, corpus[0])
    assert result_df.isEmpty() and (
        result_df.dtypes == docs_df.dtypes or name == "sentencepiece"
    )
