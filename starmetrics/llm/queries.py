"""Ready-made jobs over a folder with documents, labels, pages and benchmark tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm import language, toxicity
from starmetrics.llm.decontamination import find_benchmark_text
from starmetrics.llm.fingerprints import compare_with_successors
from starmetrics.llm.main_text import extract_main_text
from starmetrics.llm.mixing import source_mix
from starmetrics.llm.near_duplicates import near_duplicate_groups
from starmetrics.llm.packing import pack
from starmetrics.llm.repeats import without_repeats
from starmetrics.llm.token_counts import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_class(parts: int) -> F.Column:
    """A fixed, even split of documents: the checksum of the id's digits modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare it with both that and the next document."""
    return compare_with_successors(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedy word pieces of every document."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85% of their runs of four words."""
    return near_duplicate_groups(_table(spark, folder, "documents"), n=4, similarity=0.85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    return pack(_table(spark, folder, "documents"), capacity=2048)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 100 bytes that occurs earlier in the documents."""
    return without_repeats(_table(spark, folder, "documents"), length=100)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten benchmark words in the documents, and which items they come from."""
    found = find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), n=10)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), _id_class(4) == 2
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a third of the documents is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), _id_class(3) == 1
    model = language.train(docs, docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents to target weights; at most two copies of a document."""
    mix = source_mix(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
