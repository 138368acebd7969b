"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; its result is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm import language
from starmetrics.llm.batches import use_small_batches
from starmetrics.llm.decontamination import remove_benchmark_text
from starmetrics.llm.near_duplicates import drop_near_duplicates
from starmetrics.llm.packing import pack
from starmetrics.llm.repeats import remove_repeats
from starmetrics.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter."""
    use_small_batches(spark)
    return language.keep_identified(docs, language.train(docs, docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, n=5, similarity=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every string of 100 bytes that occurs earlier in the corpus."""
    use_small_batches(spark)
    return remove_repeats(docs, length=100)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every run of ten words that occurs in the benchmark."""
    use_small_batches(spark)
    return remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), n=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    use_small_batches(spark)
    return pack(docs, capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
