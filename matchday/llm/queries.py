"""The corpus operators applied to a folder of tables: ``documents``, ``benchmark``, ``labels``.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns one row for
each document (or piece of one), with figures and digests in place of long texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import decontamination, exact_dedup, jaccard_join, language_id, license_scan, packing, pseudonyms, quality, repeated_text, sharding, token_counts
from matchday.llm.storage import held_out, matching, shared_path, without_repeated_rows, written
from matchday.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes for parallel readers."""
    placed = sharding.assign(read_table(spark, tables_dir, "documents"), 40, shared_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to plan context lengths and training budgets."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote benchmark items, which would spoil an evaluation."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_benchmark(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated",
    )


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    return exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, learned from labels of three quarters of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    field = quality.train(docs.where(~held_out()).select("doc_id", "text"), labels)
    return quality.score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), field).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; ``spark.matchday.pseudonym.key`` keeps links across runs."""
    key = spark.conf.get("spark.matchday.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return jaccard_join.group_similar(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere.

    ``text`` is that rest; a character that a passage cuts in two becomes U+FFFD there, while
    the digest is that of the exact bytes.

    A row that is there twice is one document, not a repeated passage.
    """
    docs = without_repeated_rows(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    lost = written(repeated_text.remove_repeats(docs), "texts-without-repeats")
    n_removed = F.reduce("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    row = lambda kept, removed, spans: [
        "doc_id", (F.octet_length(kept) + removed).alias("n_bytes"), removed.alias("n_removed"), spans.cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"), F.make_valid_utf8(kept.cast("string")).alias("text"),
    ]
    none = F.lit(0).cast("long")
    # only documents that lose something pass through the search's shuffles
    others = matching(docs, lost, "left_anti").select(*row(F.coalesce(F.col("text"), F.lit("")).cast("binary"), none, none))
    return others.unionByName(lost.select(*row(F.col("kept"), n_removed, F.size("spans"))))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote, to keep texts whose terms forbid training apart.

    The base labels come from places with all words of a known phrase, ``labels`` also from
    longer notices and from notices that were changed a little.
    """
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("exact", lambda p: p.notice.isin(*license_scan.PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    found = found.withColumn("base", phrases)
    first = F.transform("base", lambda p: p.first_word.cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.concat("base", "spans")).alias("labels"), F.col("best").alias("score"),
    )
