"""Exact deduplication of texts through recipes of content-defined chunks.

A text without white space is cut where its own characters say so, which makes equal
texts give equal chunks. A chunk's short identifier is checked against its SHA-256 over
the whole corpus, and texts are then compared by their ordered identifiers. A document's
text is read once and never moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import written

#: White space that doesn't count when texts are compared.
BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
#: A chunk ends at three such characters after 64 others, or after 2048 characters.
CHUNK = r"(?s).{64,2045}?[bgkmpvw][aeiou][dlnrst]|.{1,2048}"


def without_blanks(text):
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id, row, chars, text_sha256`` and the identifiers and digests of a text's chunks.

    ``row`` tells equal rows apart once the result is written.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.char_length(text).alias("chars"), without_blanks(text).alias("bare"))
    cut = cut.select("doc_id", "row", "chars", F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"), F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    return cut.select(
        "doc_id", "row", "chars", "text_sha256",
        F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c.cast("binary"), 256))).alias("digests"),
    )


def verified(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``digests`` by ``recipe``, in which equal entries are equal chunks.

    The chunk dictionary shows identifiers that stand for two different chunks. Documents
    with such an identifier are compared by digests instead.
    """
    chunks = rows.select("doc_id", F.explode(F.arrays_zip("ids", "digests")).alias("c")).select("doc_id", "c.ids", "c.digests")
    clashes = chunks.select("ids", "digests").distinct().groupBy("ids").count().where("count > 1").select("ids")
    unclear = chunks.join(clashes, "ids", "left_semi").select("doc_id").distinct().withColumn("unclear", F.lit(True))
    recipe = F.when(F.col("unclear"), F.col("digests")).otherwise(F.transform("ids", lambda i: F.unhex(F.hex(i))))
    return rows.join(unclear, "doc_id", "left").select("doc_id", "row", "chars", "text_sha256", recipe.alias("recipe"))


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, a row for every document.

    Texts are equal if they agree after ASCII white space is deleted. The longest original
    stays, and among these the smallest ``doc_id``; of repeated rows, one stays. Null texts are empty texts, which are all
    equal. ``text_sha256`` is the digest of the text without white space.
    """
    rows = written(verified(written(recipes(docs), "recipes")), "verified-recipes")
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), "doc_id", "row")).alias("best")
    groups = written(rows.groupBy("recipe").agg(best, F.count("*").alias("group_size")), "text-groups")
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )
