"""Credential detection and redaction using built-in Spark functions.

High-recall regexes extract candidates: values assigned to a name like ``password``, and any long
token. Most candidates are digests, identifiers or placeholders, so a random forest trained on
labelled findings classifies them. Its trees are compiled into a single SQL expression, so scanning
and redaction are row-level operations.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.expressions import (
    build_alternation_regex,
    let,
    extract_matches,
    prefix_sums,
)
from foldwise.session import materialize
from foldwise.sources.saved import Saveable

# Common words in prose and source code that make up identifiers and placeholders.
DICTIONARY = tuple(
    """access account action add admin all and api app application array auth base body buffer build
    button cache call change check class client close code column command config connection content
    context control copy count create current data database date default delete demo device dummy
    element email env environ error event example factory fake field file filter find first for form
    format from function get group handle header here home host image index info input insert item
    key label last length level line link list load local log login main manager map max message
    method mode model name new next node none not null number object open option order output page
    parse pass password path place point port private process public query read redacted remove
    replace request required resource response result return sample save search secret select self
    send server service session set setting size source start state status store stream string
    system table task test text that the this time title token type undefined update url user value
    version view window with word work write your""".split()
)
CONTEXT_CHARS = 40
_FINDING_FIELDS = ("value", "before", "after", "path")

_CREDENTIAL_NAME_PATTERN = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth"
)
# Prefixes of well-known vendor tokens, JWTs and private keys.
_VENDOR_PREFIX_PATTERN = "A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|hf_|npm_|[sr]k[-_]|xox[abprs]-|eyJ|-----BEGIN"
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----[\s\S]{0,8192}?-----END [A-Z ]+-----"
_URL_PASSWORD_PATTERN = r":(?=[^\s/@]{3,128}+@)(?<=://[^\s/:@]{1,64}:)[^\s/@]++"
_ASSIGNMENT_PATTERN = (
    rf"""[=:](?<=(?i:{_CREDENTIAL_NAME_PATTERN})["']?[ \t]{{0,4}}[=:])[=>]?[ \t]{{0,4}}+"""
    r"""(?:"[^"\n]{6,256}+(?=")|'[^'\n]{6,256}+(?=')|["']?[^\s"',;&]{6,}+)"""
)
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?:eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+|(?=[\w+/-]{16})"
    rf"(?={_VENDOR_PREFIX_PATTERN}|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++(?:==?+(?![\w\x22\x27]))?)"
)
CANDIDATE_PATTERN = "|".join(
    [
        _PRIVATE_KEY_PATTERN,
        _URL_PASSWORD_PATTERN,
        _ASSIGNMENT_PATTERN,
        _LONG_TOKEN_PATTERN,
    ]
)
_ASSIGNMENT_PREFIX_PATTERN = r"""^(?:[=:][=>]?[ \t]*["']?)?"""

# Boolean features of a finding's value, context and path, as (field, regex) pairs.
_REGEX_FEATURES = {
    "has_vendor_prefix": ("value", f"^(?:{_VENDOR_PREFIX_PATTERN})"),
    "is_template": ("value", r"^[$<{\[%*]|[(\[)]$"),
    "is_assigned": (
        "before",
        rf"""(?i)(?:{_CREDENTIAL_NAME_PATTERN})["']?\s*[=:][=>]?\s*["']?\z|://\S+:\z""",
    ),
    "follows_credential_word": (
        "before",
        rf"(?i)(?:{_CREDENTIAL_NAME_PATTERN}|bearer)\W++(?:\w{{1,3}}\W+)?\z",
    ),
    "follows_digest_word": (
        "before",
        r"(?i)(?:commit|sha-?\d*|md5|sum|digest|hash|etag|id|revision|integrity|base64)\W*\z",
    ),
    "precedes_example_word": ("after", r"(?i)example|sample|dummy|fake|placeholder"),
    "in_tests_or_docs": ("path", r"(?i)test|spec|fixture|example|sample|docs?/|readme"),
    "in_lock_file": ("path", r"(?i)lock|\.sum$|\.min\.|\.svg$|\.map$"),
    "in_configuration": (
        "path",
        r"(?i)\.env|config|settings|secret|credential|\.ya?ml$|\.ini$",
    ),
}


def features(
    finding: Column, dictionary: Sequence[str] = DICTIONARY
) -> dict[str, Column]:
    """Build feature columns from a struct of ``value``, ``before``, ``after`` and ``path``."""
    value = finding["value"]
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def predictable_ratio(codes: Column) -> Column:
        predictable = F.filter(
            codes, lambda code, i: (code - F.get(codes, i - 1)).between(0, 1)
        )
        return F.size(predictable) / length

    by_initial = groupby(
        sorted(word for word in dictionary if word), key=lambda word: word[0]
    )
    word_patterns = [
        f"{re.escape(initial)}(?:{build_alternation_regex(word[1:] for word in words)})"
        for initial, words in by_initial
    ]
    n_runs = F.regexp_count(value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"))
    return {
        "length": length,
        "class_transitions": (n_runs - 1) / length,
        "predictable_transitions": let(
            F.transform(F.split(value, ""), F.ascii), predictable_ratio
        ),
        "digit_share": match_ratio("[0-9]+"),
        "non_hex_share": match_ratio("[^0-9a-fA-F-]+"),
        "dictionary_coverage": match_ratio(f"(?iu){'|'.join(word_patterns)}"),
        **{
            name: finding[field].rlike(pattern)
            for name, (field, pattern) in _REGEX_FEATURES.items()
        },
    }


def _feature_array(finding: Column, dictionary: Sequence[str]) -> Column:
    return F.array(
        *(value.cast("double") for value in features(finding, dictionary).values())
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert one tree from MLlib's debug string to nested SQL ``if``s on feature array ``x``."""
    line = next(lines)
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"


def _split_at_candidates(text: Column, path: Column) -> Column:
    """Split text into an array of findings, each with the preceding plain text as its ``gap``.

    The last element has the remaining text as its gap and an empty value. The text is never indexed
    by character offset, so the cost stays linear regardless of the number of candidates.
    """

    def build_finding(gaps: Column, matches: Column, i: Column) -> Column:
        gap = F.concat(
            gaps[i], F.regexp_extract(matches[i], _ASSIGNMENT_PREFIX_PATTERN, 0)
        )
        # A long key name can itself be a candidate, but must still appear in its value's context.
        before = F.concat_ws("", F.get(matches, i - 1), gap)
        after = F.concat_ws("", F.get(gaps, i + 1), F.get(matches, i + 1))
        return F.struct(
            gap.alias("gap"),
            F.regexp_replace(matches[i], _ASSIGNMENT_PREFIX_PATTERN, "").alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
            F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        )

    def build_findings(parts: Column) -> Column:
        return F.transform(parts[1], lambda _, i: build_finding(parts[0], parts[1], i))

    gaps = F.split(text, CANDIDATE_PATTERN)
    matches = F.array_append(extract_matches(text, CANDIDATE_PATTERN), "")
    return let(F.array(gaps, matches), build_findings)


@dataclass(frozen=True)
class SecretScanner(Saveable):
    """A secret classifier backed by a random forest compiled to SQL.

    ``votes_sql`` computes the fraction of trees voting "secret"; ``min_score`` is the threshold.
    Rows are scored independently, so duplicate rows get the same findings. Null or empty text has
    no findings, and a null path is treated as empty.
    """

    votes_sql: str
    dictionary: Sequence[str] = DICTIONARY
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        n_trees: int = 25,
        max_depth: int = 8,
        max_findings: int = 50_000,
        seed: int = 0,
    ) -> Self:
        """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        The output of ``scan`` with ``reveal=True`` can be used once ``is_secret`` is reviewed.
        Unlabelled rows are ignored, and at most ``max_findings`` rows are sampled by hash.
        """
        finding = F.struct(
            *(F.coalesce(field, F.lit("")).alias(field) for field in _FINDING_FIELDS)
        )
        labelled_df = findings.select(
            finding.alias("finding"), F.col("is_secret").cast("double").alias("label")
        ).dropna()
        sample_df = (
            materialize(labelled_df)
            .orderBy(F.xxhash64("finding", "label"))
            .limit(max_findings)
        )
        vectors = array_to_vector(_feature_array(F.col("finding"), dictionary))
        train_df = materialize(sample_df.select("label", vectors.alias("features")))
        if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
            raise ValueError("the findings must include secrets and false positives")
        forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
        lines = map(str.strip, forest.fit(train_df).toDebugString.splitlines())
        trees = [_tree_to_sql(lines) for line in lines if line.startswith("Tree ")]
        return cls(f"({' + '.join(trees)}) / {n_trees}", dictionary)

    def _scored(self, docs: DataFrame, text_column: str, path_column: str) -> DataFrame:
        """Return each ``document`` with its ``findings`` and ``scores`` (null if there are none)."""
        text = column(text_column).cast("string")
        path = column(path_column)
        findings = F.when(
            text.rlike(CANDIDATE_PATTERN), _split_at_candidates(text, path)
        )
        findings_df = docs.select(
            F.struct("*").alias("document"), findings.alias("findings")
        )
        candidates = F.filter("findings", lambda finding, i: i < F.size("findings") - 1)
        vectors = F.transform(
            candidates, lambda finding: _feature_array(finding, self.dictionary)
        )
        scores = F.expr(f"transform(vectors, x -> {self.votes_sql})")
        return findings_df.withColumn("vectors", vectors).withColumn("scores", scores)

    def scan(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str = "source",
        reveal: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret`` per candidate.

        ``start`` is a zero-based offset in code points. The value and its context are included only
        when ``reveal`` is true. Does not shuffle.
        """
        sizes = F.expr(
            "transform(findings, found -> bigint(length(found.gap || found.value)))"
        )
        scored_df = self._scored(docs, text_column, path_column).withColumn(
            "ends", prefix_sums(sizes)
        )
        exploded_df = scored_df.select(
            F.col("document")[id_column].alias("doc_id"),
            F.inline(F.arrays_zip("findings", "scores", "ends")).alias(
                "finding", "score", "end"
            ),
        )
        return exploded_df.filter("score IS NOT NULL").select(
            "doc_id",
            F.expr("`end` - length(finding.value) AS start"),
            F.length("finding.value").alias("length"),
            "score",
            (F.col("score") >= self.min_score).alias("is_secret"),
            *(f"finding.{field}" for field in _FINDING_FIELDS if reveal),
        )

    def redact(
        self,
        docs: DataFrame,
        text_column: str = "text",
        path_column: str = "source",
        replacement: str = "[REDACTED]",
    ) -> DataFrame:
        """Return all documents with secrets replaced and other text unchanged. Does not shuffle."""

        def redact_finding(finding: Column, score: Column) -> Column:
            value = F.when(score >= self.min_score, replacement).otherwise(
                finding["value"]
            )
            return F.concat(finding["gap"], value)

        document = F.col("document")
        redacted = F.array_join(F.zip_with("findings", "scores", redact_finding), "")
        overrides = {text_column: F.coalesce(redacted, document[text_column])}
        scored_df = self._scored(docs, text_column, path_column)
        return scored_df.select(
            *(overrides.get(c, document[c]).alias(c) for c in docs.columns)
        )
