"""From raw documents to packed training sequences, one written table after the other.

``run(spark, tables_dir)`` applies STAGES to the ``documents`` table. Each stage reads what
the one before kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import decontamination, exact_dedup, jaccard_join, language_id, packing
from matchday.llm.queries import tokenizer
from matchday.llm.storage import held_out, matching, without_repeated_rows, written
from matchday.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labels know.

    Without any labels no language can be told, so all documents with letters stay.
    """
    model = language_id.train(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return written(found.where("not unfamiliar").select(*docs.columns), "known-languages")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of each document."""
    docs = without_repeated_rows(docs)
    return matching(docs, exact_dedup.group_equal_texts(docs).where("not kept"), "left_anti")


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return matching(docs, jaccard_join.group_similar(docs).where("doc_id != component_id"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items at length."""
    found = decontamination.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return written(found.where(~F.col("contaminated")).select(*docs.columns), "without-benchmarks")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
