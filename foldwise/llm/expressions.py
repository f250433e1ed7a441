"""Column expression helpers for operators implemented with built-in Spark functions."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai, Lao, kana and Han: scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[{_UNSPACED_SCRIPT_RANGES}]"
"""A run of letters and digits, or one character of a script without spaces."""


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a column into any lambda that references it, so it would be recomputed for
    every element. Binding it as a lambda argument prevents this.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Return an array's inclusive prefix sums, using an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    def scan(values: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(values)))), values, scan_step
        )

    return let(numbers, scan)


def build_alternation_regex(strings: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    return "|".join(
        map(re.escape, sorted(strings, key=lambda string: (-len(string), string)))
    )


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches in order, or an empty array if the text is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)
