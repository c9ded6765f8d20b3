"""Jobs over the stored ``documents`` table: one function of (spark, data_dir) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import (
    decontaminate, host_reputation, language, mixing, near_duplicates, periodic_runs, quality, ranked_search, repeated_bytes, repeated_words, token_counts,
    token_store, toxicity,
)
from tracelens.session import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item."""
    matches = decontaminate.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return decontaminate.contamination_report(matches)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of each document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents into a token store in the shared work folder; report what reading it back gives."""
    return store_tokens(spark, read(spark, data_dir, "documents"))


def store_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    path = work_dir(spark, "token-store")
    token_store.write_token_store(documents, path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.token_checksums(token_store.read_token_store(spark, path))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents replicated so that small sources count for more, in random order."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and boilerplate lines of each document, and whether to keep it."""
    return quality.quality_report(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them by id."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.fold("doc_id", 4) == 2
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels of two thirds of them by id."""
    held_out = lambda c: language.fold(c, 3) == 1
    scores = toxicity.toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out("id"))
    return scores.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")


def without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one has."""
    left = repeated_words.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by sharing 85 percent of their four-word shingles, with their group."""
    return near_duplicates.similar_groups(read(spark, data_dir, "documents"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes or more that an earlier one has."""
    left = repeated_bytes.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# Addresses that are settled whatever their host's reputation.
ADDRESS_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page, by rules for its address, else by how many of its host's labelled pages are of low quality.

    A page's label is the one stored under its id.
    """
    labels = read(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return host_reputation.judge_pages(read(spark, data_dir, "pages"), labels, ADDRESS_RULES)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Periodic runs of each document, the strongest of them, and hashes of the runs and of the collapsed text."""
    found = periodic_runs.find_periodic_runs(documents).withColumn("most", periodic_runs.most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
