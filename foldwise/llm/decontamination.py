"""Benchmark contamination detection in Spark SQL, robust to changed numbers, names and units.

Each text has two representations: *literal* lower-case words, and a *template* in which numbers,
names and units are replaced by typed placeholders, called slots. Sliding windows over both are
hash-joined with the benchmark's windows. A template match counts only if its slots are substituted
consistently: "Alice" must map to the same name throughout, and "Bob" must map to a different one.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.llm.bloom import bloom_semi_join
from foldwise.llm.expressions import WORD_PATTERN, let, extract_matches, index_range
from foldwise.llm.tables import ROW_KEY, row_key, exclude_documents
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize

NUMBER, NAME, UNIT = SLOTS = "<number>", "<name>", "<unit>"
# English number words; units of length, mass, volume, time, money and proportion; unit symbols.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half""".split()
)
UNIT_NOUNS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile gram kilogram ton tonne ounce pound liter litre milliliter millilitre gallon pint cup
    second minute hour day week month year dollar euro cent rupee degree""".split()
)
UNIT_SYMBOLS = (
    """inch inches foot feet percent yen mm cm m km ft yd mi mg g kg lb lbs oz ml l
    sec min hr hrs mph kph $ € £ ¥ % °""".split()
)
UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]
# Changing a name can change its pronouns, so the template maps all of these to one token.
PRONOUNS = "he she him her his hers himself herself".split()

TOKEN_PATTERN = rf"[0-9]++(?:[.,][0-9]++){{0,6}}|{WORD_PATTERN}|[$€£¥%°]"


def _template_token(token: Column, word: Column) -> Column:
    """Map a token to its template form.

    Capitalised words are treated as names regardless of position, so a window's template does not
    depend on its context.
    """
    return (
        F.when(word.isin(PRONOUNS), "he")
        .when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .otherwise(word)
    )


def tokenize_with_template(text: Column) -> Column:
    """Tokenize text into a struct of lower-case ``words`` and aligned ``template`` tokens."""

    def build_struct(tokens: Column) -> Column:
        return let(
            F.transform(tokens, lambda token: F.lower(token)),
            lambda words: F.struct(
                words.alias("words"),
                F.zip_with(tokens, words, _template_token).alias("template"),
            ),
        )

    return let(extract_matches(text, TOKEN_PATTERN), build_struct)


def _extract_windows(texts: DataFrame, keys: list[str], sizes: Column) -> DataFrame:
    """Return all literal and template windows of the given sizes. Spark prunes unused columns."""
    stacked = texts.select(
        "*", F.expr("stack(2, true, words, false, template) AS (is_literal, tokens)")
    ).withColumn("size", F.explode(sizes))
    window_starts = stacked.withColumn(
        "start", F.explode(index_range(F.size("tokens") - F.col("size") + 1))
    )
    return window_starts.selectExpr(
        *keys,
        "is_literal",
        "start",
        "xxhash64(is_literal, slice(tokens, start + 1, size)) AS hash",
        "slice(words, start + 1, size) AS words",
        "slice(tokens, start + 1, size) AS tokens",
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each original value has one substitute and that distinct names stay distinct."""
    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return (F.size(F.array_distinct(slots["original"])) == F.size(slots)) & (
        F.size(F.array_distinct(name_slots["found"])) == F.size(name_slots)
    )


@dataclass(frozen=True)
class Decontamination:
    """Detects and removes documents that contain benchmark items.

    A document is contaminated when matching windows of ``window`` tokens cover ``min_tokens`` of an
    item or ``min_share`` of it, whichever is less. An item shorter than ``window`` forms a single
    window. Items under ``min_item_tokens``, including null and empty ones, are too short to
    indicate contamination and are ignored. Template windows that are mostly slots are also
    ignored, but their words are still matched literally.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 4
    id_column: str = "doc_id"
    text_column: str = "text"

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and item (``item_id``, ``text``) that share a window.

        Each row has the ids, ``text_hash``, the item's ``n_tokens``, the covered token counts
        (``n_verbatim``, ``n_matched``) and a ``kind``: ``verbatim`` and ``reparameterised`` are
        ``contaminated``, while ``inconsistent`` and ``partial`` are not. Duplicate rows count
        once. Non-matching windows are filtered out during the document scan.
        """
        item_windows = materialize(self._item_windows(benchmark))
        sizes = sorted(item_windows.agg(F.collect_set(F.size("tokens"))).first()[0])
        tokenized_docs = docs.select(
            *row_key(self.id_column, self.text_column),
            F.inline(F.array(tokenize_with_template(column(self.text_column)))),
        )
        doc_windows = _extract_windows(
            tokenized_docs, ROW_KEY, F.lit(sizes).cast("array<int>")
        )
        matches = bloom_semi_join(doc_windows, item_windows, "hash").select(
            *ROW_KEY, "hash", "start", "words"
        )
        matches = materialize(matches.toDF(*ROW_KEY, "hash", "found_at", "found"))
        return self._judged(
            LookupTable.of(item_windows, ["hash"]).attach(matches, "inner")
        )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select("item_id", "text").distinct()
        items = items.select(
            "item_id",
            F.xxhash64("text").alias("version"),
            F.inline(F.array(tokenize_with_template(items.text))),
        ).withColumn("n_tokens", F.size("words"))
        items = items.filter(F.col("n_tokens") >= max(self.min_item_tokens, 1))
        sizes = F.array(F.least("n_tokens", F.lit(self.window)))
        n_non_slot_tokens = F.size(reduce(F.array_remove, SLOTS, F.col("tokens")))
        windows = _extract_windows(items, ["item_id", "version", "n_tokens"], sizes)
        return windows.filter(3 * n_non_slot_tokens >= F.size("tokens"))

    def _judged(self, matches: DataFrame) -> DataFrame:
        """Classify each document-item pair by token coverage.

        Matching windows are grouped by relative offset and checked for consistent slots. Each
        ``collect_set`` is bounded by the number of tokens in one item.
        """
        pair_keys = [*ROW_KEY, "item_id", "version", "n_tokens"]
        tokens = matches.select("*", F.posexplode("tokens").alias("at", "kind"))
        slot = F.expr("struct(kind, words[at] AS original, found[at] AS found)")
        alignments = tokens.groupBy(
            *pair_keys, "is_literal", F.col("found_at") - F.col("start")
        ).agg(
            F.collect_set(F.col("start") + F.col("at")).alias("covered"),
            F.collect_set(F.when(F.col("kind").isin(*SLOTS), slot)).alias("slots"),
        )
        coverage = alignments.withColumn(
            "is_consistent", _is_consistent_substitution(F.col("slots"))
        )
        counts = (
            coverage.withColumn("at", F.explode("covered"))
            .groupBy(*pair_keys)
            .agg(
                F.expr("size(collect_set(if(is_literal, at, NULL))) AS n_verbatim"),
                F.expr("size(collect_set(if(is_consistent, at, NULL))) AS n_matched"),
                F.expr("size(collect_set(at)) AS n_similar"),
            )
        )
        threshold = F.least(F.lit(self.min_tokens), F.col("n_tokens") * self.min_share)
        is_contaminated = F.col("n_matched") >= threshold
        kind = (
            F.when(
                is_contaminated & (F.col("n_verbatim") == F.col("n_matched")),
                "verbatim",
            )
            .when(is_contaminated, "reparameterised")
            .when(F.col("n_similar") >= threshold, "inconsistent")
            .otherwise("partial")
        )
        result_columns = {"kind": kind, "contaminated": is_contaminated}
        return counts.withColumns(result_columns).drop("version", "n_similar")

    def flags(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and the matched ``item_ids`` for each row of ``docs``.

        ``reparameterised`` is true if any item matched with substituted values. Null and empty
        texts are never contaminated.
        """
        matched_items = (
            self.overlaps(docs, benchmark)
            .filter("contaminated")
            .groupBy(ROW_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.bool_or(F.col("kind") == "reparameterised").alias("reparameterised"),
            )
        )
        doc_keys = docs.select(*row_key(self.id_column, self.text_column))
        return (
            LookupTable.of(materialize(matched_items), ROW_KEY)
            .attach(doc_keys)
            .selectExpr(
                "doc_id",
                "item_ids IS NOT NULL AS contaminated",
                "coalesce(reparameterised, false) AS reparameterised",
                "coalesce(item_ids, array()) AS item_ids",
            )
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark item."""
        contaminated = self.overlaps(docs, benchmark).filter("contaminated")
        return exclude_documents(docs, contaminated, self.id_column, self.text_column)
