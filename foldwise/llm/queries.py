"""Predefined ``(spark, folder)`` queries that apply each corpus operator to full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontamination import Decontamination
from foldwise.llm.languages import LanguageIdentifier
from foldwise.llm.pieces import PieceModel
from foldwise.llm.secret_examples import generate_synthetic_findings
from foldwise.llm.secrets import SecretScanner
from foldwise.llm.shards import write_training_shards
from foldwise.llm.simhash import group_near_duplicates
from foldwise.llm.tables import is_held_out, read_corpus_table
from foldwise.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from foldwise.llm.urls import HostReputation, Rule, classify_urls, extract_path
from foldwise.llm.vocabularies import RankVocabulary
from foldwise.operators.joins import LookupTable
from foldwise.session import new_scratch_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
URL_RULE_MATCHES_SQL = """
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    parsed AS (
        SELECT page_id,
            lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
    FROM parsed p LEFT JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, folder, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate candidate credentials in the documents and classify them with a random forest."""
    scanner = SecretScanner.fit(generate_synthetic_findings(spark))
    return scanner.scan(read_corpus_table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences and return the sequence index."""
    docs = read_corpus_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "shards")
    return write_training_shards(docs, output_path, RankVocabulary.read(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity against 0.7 (``predicted``) and its language's threshold."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored_df = ToxicityFilter.fit(docs, labels.filter(~is_held_out())).judge(docs)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to host reputation.

    A page's URL path ends with its document id. If that document is labelled, the page counts as
    bad when the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, folder, "pages")
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "greatest(toxic = 1, quality = 0) AS bad"
    )
    doc_id = F.regexp_extract(extract_path(F.col("url")), r"/([0-9]+)(?:\.html|/)?$", 1)
    page_docs_df = pages.select(
        "url", doc_id.try_cast("bigint").alias("doc_id")
    ).dropna()
    reputation = HostReputation.fit(
        LookupTable.of(labels, ["doc_id"]).attach(page_docs_df, "inner")
    )
    return classify_urls(pages, reputation, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    docs = read_corpus_table(spark, folder, "documents")
    identifier = LanguageIdentifier.fit(docs.filter(~is_held_out()))
    return docs.select("doc_id", identifier.identify(docs).alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return Decontamination().flags(docs, benchmark)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return PieceModel.read(spark).encode_documents(
        read_corpus_table(spark, folder, "documents")
    )
