"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken 2003) using built-in Spark functions.

Each k-gram of words gets a rolling hash, and the minimum of every ``window`` consecutive hashes is
selected with its position. Two texts that share ``window + k - 1`` consecutive words are guaranteed
to share a selected hash within that passage. Passages shorter than ``k`` words are never matched.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.expressions import WORD_PATTERN, let, extract_matches, index_range
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize


@dataclass(frozen=True)
class Winnowing:
    k: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.k <= 24 and self.window >= 1):
            raise ValueError(f"k must be from 1 to 24 and window positive, not {self}")

    def fingerprint(self, text: Column) -> Column:
        """Return an array of ``position`` (k-gram word offset) and ``hash``, sorted by position.

        Case, punctuation and whitespace are ignored, except that symbol-only text counts as one
        word. Text shorter than ``k`` words forms a single k-gram, and fewer than ``window`` hashes
        form a single window. Null and blank texts have an empty fingerprint. Each row is processed
        independently, in time linear in the text length.
        """
        words = let(
            extract_matches(F.lower(text), WORD_PATTERN),
            lambda matches: F.when(F.size(matches) > 0, matches).otherwise(
                extract_matches(text, r"(?s)\S.*")
            ),
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(let(word_hashes, self.rolling_hashes), self.select)

    def rolling_hashes(self, word_hashes: Column) -> Column:
        """Hash each k-gram of ``word_hashes`` with a shift-and-XOR polynomial to avoid overflow.

        A rolling update adds a word with ``hash << 1 ^ word`` and removes one with
        ``hash ^ word << k``. SQL keeps no state between array elements, so each position is
        computed independently from its k words.
        """

        def hash_kgram(start: Column) -> Column:
            kgram_hash = word_hashes[start]
            for offset in range(1, self.k):
                kgram_hash = F.shiftleft(kgram_hash, 1).bitwiseXOR(
                    word_hashes[start + offset]
                )
            return kgram_hash

        zero = F.lit(0).cast("bigint")
        text_hash = F.aggregate(
            word_hashes, zero, lambda acc, x: F.shiftleft(acc, 1).bitwiseXOR(x)
        )
        kgram_hashes = F.transform(
            index_range(F.size(word_hashes) - (self.k - 1)), hash_kgram
        )
        return F.when(
            F.size(word_hashes).between(1, self.k - 1), F.array(text_hash)
        ).otherwise(kgram_hashes)

    def select(self, hashes: Column) -> Column:
        """Select the minimum hash in each window (rightmost on ties), deduplicated by position."""
        n_hashes = F.size(hashes)

        def find_rightmost_min(start: Column) -> Column:
            indices = F.sequence(start, F.least(start + self.window, n_hashes) - 1)
            return F.aggregate(
                indices,
                start,
                lambda argmin, i: F.when(hashes[i] <= hashes[argmin], i).otherwise(
                    argmin
                ),
            )

        starts = index_range(
            F.greatest(n_hashes - (self.window - 1), F.least(n_hashes, F.lit(1)))
        )
        positions = F.array_distinct(F.transform(starts, find_rightmost_min))
        return F.transform(
            positions, lambda i: F.struct(i.alias("position"), hashes[i].alias("hash"))
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def digest(fingerprint: Column) -> Column:
    """Return a deterministic 32-character hex digest of a fingerprint."""
    halves = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), fingerprint)), 16, "0") for salt in (0, 1)
    ]
    return F.lower(F.concat(*halves))


def build_fingerprint_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    winnowing: Winnowing = Winnowing(),
) -> DataFrame:
    """Explode each input row's fingerprint into rows of ``doc_id``, ``position`` and ``hash``."""
    exploded = F.inline(winnowing.fingerprint(column(text_column)))
    return docs.select(column(id_column).alias("doc_id"), exploded)


def match_first_occurrences(index: DataFrame) -> DataFrame:
    """Return the ``build_fingerprint_index`` rows whose hash also occurs under a smaller id.

    Adds the hash's first occurrence as ``source_id`` and ``source_position``. Matching only the
    first occurrence keeps the output linear, rather than quadratic, in the number of documents
    that share a passage. Null ids never match.
    """
    index = materialize(index.filter(F.col("doc_id").isNotNull()))
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("position").alias("source_position")
    )
    id_ranges = index.groupBy("hash").agg(
        F.min(location).alias("first"), F.max("doc_id").alias("last")
    )
    shared_hashes = materialize(
        id_ranges.filter("last > first.source_id").select("hash", "first.*")
    )
    return (
        LookupTable.of(shared_hashes, ["hash"])
        .attach(index, "inner")
        .filter("doc_id > source_id")
    )
