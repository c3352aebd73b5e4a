"""Reports of the corpus operators over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import (decontamination, embeddings, importance, language, packing, secrets, simhash, substrings, tokens,
                           topk, toxicity, urls)
from ridgeline.session import fresh_path, read_table

#: Host, beginning of the path, verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(parts: int) -> F.Column:
    """A document's part of the corpus for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in 13-word windows of benchmark items, and in which items'."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth embedding."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the longest rule for its host and path."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("on_host"), F.lit(p).alias("on_path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, hashes and other random strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.log_ratios(secrets.labelled_strings(docs)))
    kinds = F.col("spans.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.PATTERNS]
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *count, F.sha2(secrets.listed(fixed), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(5) == 0
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files; place, number and checksum of each document's ids as read back."""
    path = fresh_path(spark, "token_ids")
    tokens.write_token_ids(read_table(spark, folder, "documents"), path, word_tokenizer())
    stored = tokens.read_token_ids(spark, path)
    return tokens.with_starts(tokens.with_checksums(stored), stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left when strings of 50 bytes go that an earlier document has."""
    found = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens that keep the sources' mixture."""
    return packing.pack(read_table(spark, folder, "documents"), word_tokenizer(), ids=False)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words resemble those of the benchmark."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to others of its label with a cosine of 0.93 or more, and its group."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
