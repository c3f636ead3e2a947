"""The operators applied to a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` and covers its whole table with the
operators' default parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.llm import (
    conversation_repair,
    decontaminate,
    language_id,
    line_dedup,
    main_text,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    sharding,
    similar_texts,
    spelling_variants,
    url_filter,
)
from sessionweave.llm.tables import checkpointed
from sessionweave.sources.tables import read_table

SHARDS = 16


def _digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the given kinds, the SHA-256 of their span list, and the list of all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return [
        *[number(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"),
    ]


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word replacements allowed: one row per pair."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of several lines that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, credentials in known formats and other strings of high entropy."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest(F.col("secrets"), tuple(k.kind for k in secret_scan.KNOWN_FORMATS)))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, e-mail addresses, IP addresses, card and phone numbers, and weaker finds."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_digest(F.col("personal"), personal_data.BASE_KINDS))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), dictionaries).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by site rule, else by how its URL reads.

    URLs whose host has a junk word are the rejected examples; those that no rule
    blocks are the accepted ones.
    """
    host, path = url_filter.host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("_rule", url_filter.matching_rule(F.col("host"), F.col("path")))
    junk = F.greatest(*[F.contains("host", F.lit(w)) for w in url_filter.JUNK_WORDS])
    label = F.when(junk, False).when(F.coalesce(F.col("_rule.verdict"), F.lit("allow")) == "allow", True)
    return url_filter.judge_urls(pages, url="url", label=label, ruled=F.col("_rule.verdict")).select(
        "page_id", "host", "path", F.col("_rule.name").alias("rule"), "verdict", "score"
    )


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    counted = checkpointed(quality_rules.text_counts(docs).drop("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    labels = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = counted.where(~failed).join(labels, "doc_id", "left_semi").withColumn("good", F.lit(True))
    cutoffs = quality_rules.fit_cutoffs(good, stratum="lang", good="good")
    return quality_rules.apply_cutoffs(counted, cutoffs, stratum="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 of about equal size, through fixed virtual slots."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_evenly(records, ["doc_id", "text_crc32"], SHARDS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates, and its number of links."""
    return similar_texts.similar_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cheapest repair and a digest of the repaired turns.

    ``conversations`` names in ``conv_id`` those to report, also where ``turns`` has none of
    their turns any more.
    """
    repairs, repaired = conversation_repair.repair_conversations(turns)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"])
    digests = repaired.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    found = repairs.drop("places").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, host=url_filter.host_and_path(F.col("url"))[0])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def word_forms(docs: DataFrame) -> DataFrame:
    """The words of all documents with their near words and the frequent form each stands for."""
    return spelling_variants.group_variants(spelling_variants.count_words(docs))
