"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, writes its result as Parquet to the
shared folder in ``spark.checkpoint.dir``, and the next reads it from there, so a
lost executor costs no more than the running stage. Stages but the last return the
columns of the documents they get.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.llm import decontaminate, language_id, line_dedup, packing, similar_texts
from sessionweave.llm.tables import checkpoint_folder
from sessionweave.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told.

    Where no document names its language, nothing can be told and all of them stay.
    """
    dictionaries = language_id.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    return language_id.identify_language(docs, dictionaries).where("not rejected").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shorten documents by passages that earlier ones have; drop those left with scraps.

    A document that keeps less than a tenth of its text was a copy with a few changes.
    """
    own_text = F.col("text").rlike(r"\S") & (9 * F.length("text") >= F.col("removed_chars"))
    shorter = line_dedup.remove_repeated_chunks(docs).where((F.col("removed_chars") == 0) | own_text)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest id of every class of near duplicates."""
    return similar_texts.first_of_each_class(docs, similar_texts.similar_texts(docs)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return decontaminate.without_leaks(docs, leaks).select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
