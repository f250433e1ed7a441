"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontamination import Decontamination
from foldwise.llm.pieces import PieceModel
from foldwise.llm.secret_examples import generate_synthetic_findings
from foldwise.llm.secrets import SecretScanner
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.llm.tables import is_held_out, read_corpus_table
from foldwise.llm.toxicity import ToxicityFilter
from foldwise.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep null and empty texts.

    The filter is trained on the ``documents`` table in ``sf_dir``, since ``labels`` refers to it.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityFilter.fit(corpus, labels.filter(~is_held_out())).clean(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null texts and texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with altered values. Keep null texts."""
    return Decontamination().clean(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    redacted = SecretScanner.fit(generate_synthetic_findings(spark)).redact(docs)
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, verified by decoding. Null and empty texts have no ids."""
    return PieceModel.read(spark).encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_items),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is checkpointed to shared storage,
    so losing an executor only reruns tasks from the current stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
