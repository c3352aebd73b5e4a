"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each takes the documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import decontamination, language, packing, secrets, simhash
from ridgeline.llm.queries import word_tokenizer
from ridgeline.session import materialize, read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fit no known language; a missing language is filled in."""
    found = language.identify(F.col("text"), language.train(docs), spark)
    return (docs.withColumn("_found", found).where("not _found.rejected")
            .withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that repeat an id count as one document; rows without an id stay.
    """
    repeated = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows."""
    clean = secrets.redact(docs, secrets.log_ratios(secrets.labelled_strings(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and lay them into sequences of 2048 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the table ``documents``; every stage's result is written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
