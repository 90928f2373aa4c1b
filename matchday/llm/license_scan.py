"""Licence notices in documents, also where words were left out, added or changed.

The hash of every K consecutive words is joined to the places of those words in the known
notices. Words that follow a notice lie on one diagonal: their place in the text minus that
in the notice stays the same, so each hit votes for its diagonal. A word more or less moves
the rest of a notice to a neighbouring diagonal; such diagonals are merged. Every hit is
compared word by word, and the share of the notice's words that a merged span really has
decides. Only hits and one row for each document are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 3
#: Phrases that name a licence, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of common licence notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution 4 0 international": "cc-by",
}
#: Notices are sent to every executor, so they may have so many words in all.
MOST_WORDS = 100_000
#: Stands for the end of a document among the hashes.
END = 0


def words_of(text: Column) -> Column:
    """Runs of letters A-Z in either case, digits and all characters beyond ASCII; A-Z in lower case.

    The Kelvin sign is the one other character whose small letter is in ASCII.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hash(words: Column, first: Column) -> Column:
    return F.xxhash64(*[F.get(words, first + i) for i in range(K)])


def notice_places(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """A row for each place of K words in a notice, and one for the end of a document."""
    if any(len(notice.split()) < K for notice in notices):
        raise ValueError(f"a notice needs at least {K} words")
    if sum(len(notice.split()) for notice in notices) > MOST_WORDS:
        raise ValueError(f"the notices have more than {MOST_WORDS} words")
    rows = [(" ".join(notice.split()), label) for notice, label in notices.items()]
    structs = F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label")) for n, label in rows])
    table = docs.sparkSession.range(1).select(F.inline(structs)).withColumn("n", F.split("notice", " "))
    places = table.select("notice", "label", "n", F.explode(F.sequence(F.lit(0), F.size("n") - K)).alias("at"))
    places = places.select("notice", "label", "at", F.slice("n", F.col("at") + 1, K).alias("gram"), _hash(F.col("n"), F.col("at")).alias("hash"))
    none = F.lit(None)
    end = docs.sparkSession.range(1).select(
        none.cast("string").alias("notice"), none.cast("string").alias("label"), F.lit(0).alias("at"),
        none.cast("array<string>").alias("gram"), F.lit(END).cast("long").alias("hash"),
    )
    return places.unionByName(end)


def diagonals(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """For each document, notice and diagonal, the places ``at`` in the notice whose K words are there.

    A row without notice holds the number of words of a document as its diagonal.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    last = F.size("words") - K
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: _hash(F.col("words"), i)))
    hashes = F.concat(F.coalesce(hashes, F.array().cast("array<long>")), F.array(F.lit(END).cast("long")))
    grams = words.select("doc_id", "text_hash", "words", F.greatest(last + 1, F.lit(0)).alias("end"), hashes.alias("hashes"))
    # No list is empty. The plain explode would test that first, with another search for words at every place.
    grams = grams.select("doc_id", "text_hash", "words", "end", F.posexplode_outer("hashes").alias("place", "hash"))
    hits = grams.join(F.broadcast(notice_places(docs, notices)), "hash")
    closing = F.col("notice").isNull() & (F.col("place") == F.col("end"))
    hits = hits.where(closing | (F.slice("words", F.col("place") + 1, K) == F.col("gram")))
    diagonal = F.when(F.col("notice").isNull(), F.size("words")).otherwise(F.col("place") - F.col("at"))
    hits = hits.select("doc_id", "text_hash", "notice", "label", diagonal.alias("diagonal"), "at")
    return hits.groupBy("doc_id", "text_hash", "notice", "label", "diagonal").agg(F.sort_array(F.collect_set("at")).alias("ats"))


def find_licenses(docs: DataFrame, notices: dict[str, str] = PHRASES | NOTICES, share: float = 0.7) -> DataFrame:
    """Licence notices in each whole text of ``docs``.

    Returns ``doc_id``, ``n_words``, ``spans`` and ``exact``. ``exact`` lists the places where
    all words of a notice stand in a row, ``spans`` those that have at least ``share`` of its
    words. For every eighth word of a notice, one may be missing or added between them;
    notices of fewer words must be whole. A place has ``first_word`` (words count from 0), ``notice``, ``label`` and ``found``, the
    share of words that is there. ``best`` is the largest such share, also below ``share``.

    Null and empty texts have no words and no places. Rows that repeat a ``doc_id`` and its
    text give one row; an empty table gives none. Other columns don't matter.
    """
    found = diagonals(docs, notices)
    length = F.size(F.split("notice", " "))
    covered = lambda ats: F.size(F.array_distinct(F.flatten(F.transform(ats, lambda a: F.sequence(a, a + K - 1))))) / length
    by_notice = Window.partitionBy("doc_id", "text_hash", "notice", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > F.floor(length / 8), F.lit(True))
    grouped = found.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_notice))
    exact = F.size("ats") == length - K + 1
    place = lambda first, share: F.struct(first.alias("first_word"), F.col("notice"), F.col("label"), share.alias("found"))
    merged = grouped.groupBy("doc_id", "text_hash", "notice", "label", "span").agg(
        F.min(F.col("diagonal") + F.get("ats", F.lit(0))).alias("first"),
        F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
        F.collect_list(F.when(exact, place(F.col("diagonal"), F.lit(1.0)))).alias("exact"),
        F.max(F.when(F.col("notice").isNull(), F.col("diagonal"))).alias("n_words"),
    )
    least = F.when(length < 8, 1.0).otherwise(share)
    merged = merged.withColumn("found", F.when(F.col("notice").isNotNull(), covered(F.col("ats")))).withColumn("least", least)
    return merged.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("found") >= F.col("least"), place(F.col("first"), F.col("found"))))).alias("spans"),
        F.sort_array(F.flatten(F.collect_list("exact"))).alias("exact"),
        F.coalesce(F.max("found"), F.lit(0.0)).alias("best"),
    ).drop("text_hash")
