"""Deterministic train/test splits and cross-validation folds for labelled data.

Rows are ordered by the MD5 digest of "<seed>:<id>", so splits are independent of feature values
and physical layout. Ids must be unique. Only rows labelled 0 or 1 are included.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_columns, require_numeric
from foldwise.functions.values import column, is_binary_label, random_sort_key
from foldwise.operators.ranking import with_row_number

log = logging.getLogger(__name__)

LABELS = (0, 1)
DIGEST_SPACE_SIZE = 2**128
MAX_LISTED_DIGESTS = 200_000
BAND_DEVIATIONS = 4


def _filter_labelled(
    df: DataFrame, label: str, id_column: str, stage: str
) -> DataFrame:
    require_columns(df, [label, id_column], stage)
    require_numeric(df, [label], stage)
    return df.filter(is_binary_label(label))


def _to_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return Fraction(str(test_share))


def count_labels(df: DataFrame, label: str) -> tuple[int, int, int]:
    """Count the rows with label 0, label 1 and neither."""
    count_exprs = [F.count_if(column(label) == value) for value in LABELS]
    n_negative, n_positive, n_rows = df.agg(*count_exprs, F.count("*")).first()
    return n_negative, n_positive, n_rows - n_negative - n_positive


def allocate_label_quotas(total: int, label_counts: Sequence[int]) -> list[int]:
    """Allocate ``total`` proportionally by largest remainder. Ties go to the first label."""
    allocations = [
        divmod(total * count, sum(label_counts) or 1) for count in label_counts
    ]
    n_remaining = total - sum(quota for quota, _ in allocations)
    rounded_up = sorted(
        range(len(label_counts)), key=lambda label: -allocations[label][1]
    )[:n_remaining]
    return [
        quota + (label in rounded_up) for label, (quota, _) in enumerate(allocations)
    ]


def allocate_test_quotas(label_counts: Sequence[int], test_share: float) -> list[int]:
    return allocate_label_quotas(
        math.ceil(sum(label_counts) * _to_fraction(test_share)), label_counts
    )


def _format_digest(number: int) -> str:
    """Format an integer as a hex digest, or as "g" (sorts after all digests) if it is too large."""
    return f"{number:032x}" if number < DIGEST_SPACE_SIZE else "g"


class _Span(NamedTuple):
    """A digest range [``low``, ``high``) with ``n_rows`` rows, ``quota`` of them below the cutoff."""

    low: int
    high: int
    n_rows: int
    quota: int

    @property
    def is_open(self) -> bool:
        return 0 < self.quota < self.n_rows and self.high - self.low > 1

    @property
    def margin_rows(self) -> int:
        """The margin of error, in rows, of a cutoff estimated by assuming uniform digests."""
        return 2 + int(
            BAND_DEVIATIONS * math.sqrt(self.quota * (1 - self.quota / self.n_rows))
        )

    def edges(self) -> list[int]:
        """Return the span's bounds and, between them, those of the cutoff's confidence band."""
        margin = self.margin_rows
        ranks = max(self.quota - margin, 0), min(self.quota + margin, self.n_rows)
        band = [
            self.low + (self.high - self.low) * rank // self.n_rows for rank in ranks
        ]
        return [self.low, *band, self.high]

    def narrowed(self, counts: dict[int, int], is_band_collected: bool) -> "_Span":
        """Return the segment containing the cutoff, given row counts keyed by segment start."""
        quota, edges = self.quota, self.edges()
        for start, n_rows in sorted(counts.items()):
            if quota <= n_rows:
                is_single_digest = is_band_collected and edges[1] <= start < edges[2]
                end = (
                    start + 1
                    if is_single_digest
                    else min(edge for edge in edges if edge > start)
                )
                return _Span(start, end, n_rows, quota)
            quota -= n_rows
        raise RuntimeError("the table changed while it was being split")


def _count_span_segments(
    digests_df: DataFrame, spans: Sequence[_Span], collect_bands: bool
) -> dict[int, dict]:
    """Count rows below, inside and above each unresolved span's band, keyed by segment start."""
    edge_exprs = [
        f"array{tuple(map(_format_digest, s.edges()))}" if s.is_open else "NULL"
        for s in spans
    ]
    segment_start = F.expr(
        "CASE WHEN digest >= edges[3] THEN NULL WHEN digest >= edges[2] THEN edges[2] "
        f"WHEN digest >= edges[1] THEN {'digest' if collect_bands else 'edges[1]'} "
        "WHEN digest >= edges[0] THEN edges[0] END AS start"
    )
    with_edges_df = digests_df.selectExpr(
        "*", f"array({', '.join(edge_exprs)})[span] AS edges"
    )
    counts = {index: {} for index, span in enumerate(spans) if span.is_open}
    for row in (
        with_edges_df.groupBy("span", segment_start)
        .count()
        .toArrow()
        .drop_null()
        .to_pylist()
    ):
        counts[row["span"]][int(row["start"], 16)] = row["count"]
    return counts


def find_digest_cutoffs(
    rows: DataFrame,
    label: str,
    id_column: str,
    seeds: Sequence[int],
    label_counts: Sequence[int],
    quotas: Sequence[int],
) -> list[list[str]]:
    """Find, per seed and label, a cutoff with exactly the label's quota of digests below it.

    Digests are uniformly distributed, so a cutoff can be estimated to within about sqrt(n) rows.
    Locating it in that band takes one scan, or two above a billion rows, and no distributed sort.
    """
    digests_df = rows.select(
        column(label).cast("int").alias("label"),
        column(id_column).cast("string").alias("id"),
        F.posexplode(F.expr(f"array({', '.join(map(str, seeds))})")).alias(
            "number", "seed"
        ),
    ).select(
        F.expr("2 * number + label AS span"),
        random_sort_key(F.col("seed"), F.col("id")).alias("digest"),
    )
    spans = [
        _Span(0, DIGEST_SPACE_SIZE, *stratum)
        for _ in seeds
        for stratum in zip(label_counts, quotas)
    ]
    while n_band_rows := sum(2 * span.margin_rows for span in spans if span.is_open):
        collect_bands = n_band_rows <= max(MAX_LISTED_DIGESTS, 50 * len(spans))
        for index, counts in _count_span_segments(
            digests_df, spans, collect_bands
        ).items():
            spans[index] = spans[index].narrowed(counts, collect_bands)
    cutoffs = [_format_digest(span.high if span.quota else span.low) for span in spans]
    return [cutoffs[i : i + 2] for i in range(0, len(cutoffs), 2)]


def build_sample_predicate(
    rows: DataFrame,
    label: str,
    id_column: str,
    seed: int,
    label_counts: Sequence[int],
    quotas: Sequence[int],
) -> Column:
    """Build a predicate that selects exactly each label's quota of rows, lowest digests first."""
    (cutoffs,) = find_digest_cutoffs(
        rows, label, id_column, [seed], label_counts, quotas
    )
    cutoff = F.when(column(label) == 0, cutoffs[0]).otherwise(cutoffs[1])
    return random_sort_key(seed, column(id_column)) < cutoff


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


@dataclass
class Split:
    """Labelled rows with a ``side`` column, plus the train, test and unlabelled row counts."""

    rows: DataFrame
    n_train: int
    n_test: int
    n_unlabelled: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("side = 'train'").drop("side")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("side = 'test'").drop("side")


def stratified_split(
    df: DataFrame, label: str, id_column: str, seed: int, test_share: float = 0.2
) -> Split:
    """Assign exactly ceil(n * test_share) rows to the test set, preserving label proportions."""
    labelled_df = _filter_labelled(df, label, id_column, "stratified_split")
    *label_counts, n_unlabelled = count_labels(df, label)
    if n_unlabelled:
        log.warning(
            "%d rows are left out because %r is neither 0 nor 1", n_unlabelled, label
        )
    quotas = allocate_test_quotas(label_counts, test_share)
    split_name = _split_name(
        build_sample_predicate(
            labelled_df, label, id_column, seed, label_counts, quotas
        )
    )
    return Split(
        labelled_df.withColumn("side", split_name),
        sum(label_counts) - sum(quotas),
        sum(quotas),
        n_unlabelled,
    )


def stable_split(
    df: DataFrame, label: str, id_column: str, seed: int, test_share: float = 0.2
) -> DataFrame:
    """Add a ``side`` assignment that is stable as the table grows. Proportions are approximate."""
    labelled_df = _filter_labelled(df, label, id_column, "stable_split")
    cutoff = _format_digest(int(_to_fraction(test_share) * DIGEST_SPACE_SIZE))
    return labelled_df.withColumn(
        "side", _split_name(random_sort_key(seed, column(id_column)) < cutoff)
    )


def stratified_folds(
    df: DataFrame,
    label: str,
    id_column: str,
    seed: int,
    n_folds: int = 5,
    position: str | None = None,
) -> DataFrame:
    """Assign ``fold_no`` round-robin per label, so each label's fold sizes differ by at most one.

    ``position`` names an optional column for the 1-based row number in the label's digest order.
    """
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    labelled_df = _filter_labelled(df, label, id_column, "stratified_folds")
    labelled_df = labelled_df.withColumn(
        "_digest", random_sort_key(seed, column(id_column))
    )
    folds_df = with_row_number(
        labelled_df, [F.col("_digest")], "_place", by=[label]
    ).drop("_digest")
    folds_df = folds_df.withColumn("fold_no", F.expr(f"int((_place - 1) % {n_folds})"))
    return (
        folds_df.withColumnRenamed("_place", position)
        if position
        else folds_df.drop("_place")
    )


def tail_holdout(df: DataFrame, order: str, size: int = 250) -> DataFrame:
    """Set ``side`` to "validation" for the last ``size`` rows by a unique column, else "tune"."""
    require_columns(df, [order], "tail_holdout")
    tail_df = df.select(column(order).alias("key")).orderBy(F.desc("key")).limit(size)
    (cutoff,) = tail_df.agg(F.min("key")).first()
    is_holdout = column(order) >= F.lit(cutoff)
    return df.withColumn("side", F.when(is_holdout, "validation").otherwise("tune"))
