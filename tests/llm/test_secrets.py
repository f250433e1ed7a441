"""Test the secret scanner on held-out cases. All credentials are fake and randomly generated."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from foldwise.llm.secret_examples import generate_synthetic_findings
from foldwise.llm.secrets import SecretScanner, features
from foldwise.llm.tables import SCHEMAS, read_corpus_table
from foldwise.session import create_local_dataframe
from tests.helpers import get_physical_plan, read_pandas, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_and_reload,
    with_conflicting_columns,
)

RNG = random.Random(7)
HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def _random_string(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length))


def _make_secrets() -> list[tuple[str, str]]:
    key_body = "\n".join(_random_string(ALPHANUMERIC + "+/", 64) for _ in range(4))
    return [
        ('token = "{}"', _random_string(HEX, 40)),
        ("storageSecretAccessKey = '{}'", _random_string(HEX, 32)),
        ("export SERVICE_API_KEY={}", _random_string(ALPHANUMERIC, 32)),
        ('{{"client_secret": "{}"}}', _random_string(ALPHANUMERIC + "+/", 42) + "=="),
        ("curl -H 'Authorization: Bearer {}'", _random_string(ALPHANUMERIC, 48)),
        ("log in with {} today", "AKIA" + _random_string(string.ascii_uppercase, 16)),
        ("pushed with {}", "ghp_" + _random_string(ALPHANUMERIC, 36)),
        (
            "postgres://app:{}@db.example.org/main",
            _random_string(ALPHANUMERIC, 13) + "7",
        ),
        ("password: {}", _random_string(ALPHANUMERIC, 10) + "#4"),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----",
        ),
    ]


def _make_non_secrets() -> list[str]:
    return [
        f"fixed in commit {_random_string(HEX, 40)}",
        f"sha256: {_random_string(HEX, 64)}",
        "see " + "-".join(_random_string(HEX, n) for n in (8, 4, 4, 4, 12)),
        f"order {_random_string(string.digits, 16)}",
        'api_key = "your_api_key_here"',
        "password = os.environ['PASSWORD']",
        "token: ${ACCESS_TOKEN}",
        'secret = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        'her secret: "Patience and a sharp knife"',
        "call DefaultConnectionFactoryManager first",
        "https://example.org/news/2021/04/page-title-here",
    ]


@pytest.fixture(scope="module")
def scanner(spark, tmp_path_factory):
    return save_and_reload(
        SecretScanner.fit(generate_synthetic_findings(spark)),
        tmp_path_factory.mktemp("scanner"),
    )


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    secrets = [case for _ in range(20) for case in _make_secrets()]
    non_secrets = [text for _ in range(20) for text in _make_non_secrets()]
    texts = [*(template.format(value) for template, value in secrets), *non_secrets]
    expected = [
        *(template.format("[REDACTED]") for template, _ in secrets),
        *non_secrets,
    ]
    docs = documents(spark, [f"{prose(1, 9)} {text}\n{prose(2, 9)}" for text in texts])
    actual = [row[1] for row in collect_rows(scanner.redact(docs), "doc_id")]
    is_correct = [
        f"{prose(1, 9)} {text}\n{prose(2, 9)}" == actual_text
        for text, actual_text in zip(expected, actual)
    ]
    assert sum(is_correct[: len(secrets)]) >= 0.97 * len(secrets)
    assert sum(is_correct[len(secrets) :]) >= 0.97 * len(non_secrets)
    assert scanner.scan(docs).select("doc_id").distinct().count() == len(texts)


def test_reports_secret_offsets_in_sample_corpus(spark, folder, scanner):
    expected = [
        (doc.doc_id, match.start(1), 40)
        for doc in read_pandas(folder, "documents").itertuples()
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', doc.text)
    ]
    docs = read_corpus_table(spark, folder, "documents")
    secrets_df = (
        scanner.scan(docs).where("is_secret").select("doc_id", "start", "length")
    )
    assert collect_rows(secrets_df, "doc_id", "start") == expected != []
    assert not re.search("Python|Exchange", get_physical_plan(scanner.redact(docs)))


def test_handles_edge_cases_and_thousands_of_secrets_per_document(spark, scanner):
    line_template = '🚢 key = "{}"\n'
    long_text = "".join(
        line_template.format(_random_string(HEX, 40)) for _ in range(5000)
    )
    rows = [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, long_text, long_text]
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["documents"])
    )
    redacted_df = scanner.redact(docs)
    assert (
        redacted_df.dtypes == docs.dtypes
        and collect_rows(redacted_df)[:-2] == collect_rows(docs)[:-2]
    )
    assert collect_rows(redacted_df)[-1][1] == line_template.format("[REDACTED]") * 5000
    start_offsets = sorted(row.start for row in scanner.scan(docs).collect())
    assert start_offsets == sorted(2 * [*range(9, len(long_text), 51)])
    assert scanner.scan(docs.limit(0)).isEmpty()


def test_retraining_learns_from_triaged_findings(spark, scanner):
    paths = ["src/app.py", "tests/data.py"]
    rows = [
        (n, f'key = "{_random_string(HEX, 32)}"', None, paths[n % 2], None)
        for n in range(200)
    ]
    docs = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    findings_df = scanner.scan(docs.where("doc_id < 150"), reveal=True)
    retrained = SecretScanner.fit(
        findings_df.withColumn("is_secret", F.col("path") == paths[0])
    )
    predictions = retrained.scan(docs.where("doc_id >= 150")).collect()
    assert (
        all(row.is_secret == (row.doc_id % 2 == 0) for row in predictions)
        and len(predictions) == 50
    )
    with pytest.raises(ValueError, match="secrets and false positives"):
        SecretScanner.fit(findings_df.withColumn("is_secret", F.lit(True)))


def test_features_match_hand_computed_values(spark):
    finding = F.expr(
        "struct('userName12' value, 'pwd=' before, '' after, 'docs/' path)"
    )
    feature_columns = (value.alias(name) for name, value in features(finding).items())
    actual = spark.range(1).select(*feature_columns).first()
    assert (actual.length, actual.is_assigned, actual.in_tests_or_docs) == (
        10,
        True,
        True,
    )
    ratios = (
        actual.class_transitions,
        actual.predictable_transitions,
        actual.dictionary_coverage,
    )
    assert ratios == pytest.approx((0.3, 0.1, 0.8))
