"""Exact and approximate quantiles for columns of any cardinality.

Spark's ``percentile`` holds every distinct value in one buffer. Here a sketch first brackets the
target rank, then a second scan counts the values on either side and collects only those inside.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import finite

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 0.001
MAX_LISTED_VALUES = 100_000


class Quartiles(NamedTuple):
    """The quartiles of a column. All three are None if it has no finite values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None


class InterpolatedQuantile(NamedTuple):
    """An exact quantile, interpolated between adjacent sorted values with weight ``share``."""

    below: float
    above: float
    share: float

    def value(self, lower: float = -math.inf, upper: float = math.inf) -> float:
        """Return the quantile of the column after clipping it to the given bounds, if any."""
        below, above = (min(max(x, lower), upper) for x in (self.below, self.above))
        return below + (above - below) * self.share


class _Bracket(NamedTuple):
    """Bounds taken from the ``n`` non-null ``values`` and expected to enclose a target rank."""

    values: Column
    n: int
    low: float
    high: float

    @property
    def is_listed(self) -> bool:
        estimated_rows = 2 * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY) * self.n
        return estimated_rows <= MAX_LISTED_VALUES


_BELOW, _ON_LOW, _INSIDE, _ON_HIGH, _ABOVE = range(5)


def compute_quartiles(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, Quartiles]:
    """Compute the quartiles of each column's finite values.

    Approximation takes one scan instead of two, with a rank error of at most 0.01% of the rows.
    """
    if exact:
        results = [
            map(InterpolatedQuantile.value, quantiles)
            for quantiles in compute_exact_quantiles(df, columns).values()
        ]
    else:
        sketches = [
            F.percentile_approx(finite(c), QUARTILES, SKETCH_ACCURACY) for c in columns
        ]
        results = df.agg(*sketches).first()
    return {
        name: Quartiles(*(quartiles or [])) for name, quartiles in zip(columns, results)
    }


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[InterpolatedQuantile]]:
    """Compute quantiles of each column's finite values, interpolated at position (n - 1) * q.

    A column with no finite values maps to an empty list.
    """
    brackets = dict(
        zip(
            columns,
            _estimate_brackets(df, [(finite(name), probabilities) for name in columns]),
        )
    )
    positions = [
        (name, bracket, (bracket.n - 1) * q)
        for name in columns
        for bracket, q in zip(brackets[name], probabilities)
    ]
    searches = [
        (bracket, [math.floor(pos), math.ceil(pos)]) for _, bracket, pos in positions
    ]
    quantiles = {name: [] for name in columns}
    for (name, _, pos), (below, above) in zip(
        positions, _find_values_at_ranks(df, searches)
    ):
        quantiles[name].append(
            InterpolatedQuantile(below, above, pos - math.floor(pos))
        )
    return quantiles


def _estimate_brackets(
    df: DataFrame, targets: Sequence[tuple[Column, Sequence[float]]]
) -> list[list[_Bracket]]:
    """Bracket each column's target quantiles in one scan. All-null columns get no brackets."""
    agg_exprs = []
    for values, probabilities in targets:
        bounds = [
            min(max(q + sign * BRACKET_MARGIN, 0.0), 1.0)
            for q in probabilities
            for sign in (-1, 1)
        ]
        sketch = F.percentile_approx(values, bounds, SKETCH_ACCURACY)
        agg_exprs.append(F.struct(F.count(values), sketch))
    return [
        (
            [
                _Bracket(values, n, low, high)
                for low, high in zip(bounds[::2], bounds[1::2])
            ]
            if n
            else []
        )
        for (values, _), (n, bounds) in zip(targets, df.agg(*agg_exprs).first())
    ]


def _tally(df: DataFrame, brackets: Sequence[_Bracket]) -> list[list[tuple]]:
    """Return a sorted histogram of (zone, value, count) entries for each bracket.

    Values that are not collected individually are aggregated into one entry per zone.
    """
    stack_args = []
    for index, bracket in enumerate(brackets):
        value = f"v{index}"
        low = f"double('{bracket.low}')"
        high = f"double('{bracket.high}')"
        zone_expr = (
            f"CASE WHEN {value} < {low} THEN {_BELOW} WHEN {value} > {high} THEN {_ABOVE} "
            f"WHEN {value} = {low} THEN {_ON_LOW} WHEN {value} = {high} THEN {_ON_HIGH} "
            f"WHEN {value} IS NOT NULL THEN {_INSIDE} END"
        )
        collect_predicate = (
            f"BETWEEN {low} AND {high}" if bracket.is_listed else f"IN ({low}, {high})"
        )
        stack_args.append(
            f"{index}, {zone_expr}, if({value} {collect_predicate}, {value}, NULL)"
        )
    counts_df = (
        df.select(*[b.values.alias(f"v{index}") for index, b in enumerate(brackets)])
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (bracket, zone, value)"
        )
        .filter("zone IS NOT NULL")
        .groupBy("bracket", "zone", "value")
        .count()
    )
    histograms = [[] for _ in brackets]
    for index, *entry in sorted(counts_df.collect()):
        histograms[index].append(entry)
    return histograms


def _find_values_at_ranks(
    df: DataFrame, searches: Sequence[tuple[_Bracket, Sequence[int]]]
) -> list[list[float]]:
    """Return the values at zero-based ranks, recursing into zones that were only counted."""
    if not searches:
        return []
    results = [[math.nan] * len(ranks) for _, ranks in searches]
    unresolved = []
    histograms = _tally(df, [bracket for bracket, _ in searches])
    for result, (bracket, ranks), histogram in zip(results, searches, histograms):
        for index, rank in enumerate(ranks):
            for zone, value, count in histogram:
                if rank < count:
                    break
                rank -= count
            if value is None:
                unresolved.append(
                    (result, index, _zone_values(bracket, zone), rank, count)
                )
            result[index] = value
    if unresolved:
        targets = [(values, [(rank + 0.5) / n]) for _, _, values, rank, n in unresolved]
        refined_searches = [
            (bracket, [rank])
            for (bracket,), (_, _, _, rank, _) in zip(
                _estimate_brackets(df, targets), unresolved
            )
        ]
        for (result, index, *_), (value,) in zip(
            unresolved, _find_values_at_ranks(df, refined_searches)
        ):
            result[index] = value
    return results


def _zone_values(bracket: _Bracket, zone: int) -> Column:
    low, high = {
        _BELOW: (-math.inf, bracket.low),
        _INSIDE: (bracket.low, bracket.high),
        _ABOVE: (bracket.high, math.inf),
    }[zone]
    return F.when((bracket.values > low) & (bracket.values < high), bracket.values)
