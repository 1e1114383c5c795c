"""From raw documents to a training mixture, one stored stage after another.

Run it with ``run(spark, folder)``, where ``folder`` holds the tables ``documents`` and
``benchmark``.  Every stage takes all that the one before kept.  The stages return the columns of
``documents``; the last adds each document's number of uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, language_id, secret_scan, simhash, source_mixing
from sluice.llm.tables import corpus_table, stored

# Texts whose best language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; null texts and texts without a letter go."""
    model = language_id.train(docs)
    found = language_id.predicted_language(spark, model, F.col("text"))
    judged = docs.withColumn("__found", found)
    kept = (F.col("__found.lang") != "und") & (F.col("__found.score") >= MIN_LANGUAGE_SCORE)
    return judged.where(kept).drop("__found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id within a group count as one document.  A row without an id stays only
    if its whole group has none.
    """
    marked = stored(docs.withColumn("__print", simhash.fingerprint(F.col("text"))), "marked_documents")
    groups = simhash.near_duplicate_groups(marked.select("doc_id", F.col("__print").alias("print")))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "print")
    first = groups.groupBy("root").agg(F.min(order).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("__id"), F.col("kept.print").alias("__kept"))
    same = (F.col("__print") == F.col("__kept")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__print"]).drop("__print")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.benchmark_matches(spark, F.col("text"), corpus_table(spark, sf_dir, "benchmark"))
    return docs.withColumn("__found", F.size(found)).where("__found = 0").drop("__found")


def secrets_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; documents without any stay as they are."""
    return docs.withColumn("text", secret_scan.without_secrets(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target shares of sources, languages and topics."""
    return source_mixing.sample_mixture(docs)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", secrets_replaced),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
