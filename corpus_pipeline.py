"""Turns raw documents into packed training sequences.

Each stage gets what the one before kept, with the columns of ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), and returns the same
columns; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.decontamination import find_benchmark_passages
from termwise.llm.language_id import UNKNOWN, identify_languages, train_trigrams
from termwise.llm.line_dedup import remove_repeated_lines
from termwise.llm.packing import default_vocabulary, pack_sequences
from termwise.llm.shared import read_table
from termwise.llm.simhash_dedup import keep_one_of_each
from termwise.sources.sinks import output_root


def identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in no known language and corrects ``lang`` for the others."""
    found = identify_languages(docs.withColumn("declared", F.col("lang")).drop("lang"), train_trigrams(docs),
                               F.col("text"), F.col("declared"), F.col("source"))
    return found.where(F.col("language") != UNKNOWN).withColumnRenamed("language", "lang").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that an earlier document has, and documents of which nothing is left."""
    found = remove_repeated_lines(docs)
    kept = found.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return keep_one_of_each(docs).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("passages.spans") == 0).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return pack_sequences(docs, default_vocabulary())


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``.

    Each stage's result is a Parquet table in a new folder of the session's
    output folder, so a lost executor never repeats an earlier stage."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
