"""Remove passages that occur more than once anywhere in a corpus, exact to the byte.

Each string of the sought length belongs to the smallest hash of the short strings in it, so
equal strings meet under one key wherever they stand. Keys seen once are dropped while rows
are still narrow. The text around keys that come back is shuffled by key, and each task finds
its repeated strings by prefix-free parsing (see :mod:`matchday.llm.phrase_order`). A key with
much text, such as that of a licence, is dealt out in parts, which exchange only hashes of
their strings and how often those occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.phrase_order import TRIGGER, repeated_starts, string_hashes
from matchday.llm.storage import matching, written

#: Bytes of the short strings whose smallest hash names a phrase.
SHORT = 96
#: Bytes that are hashed at once.
BLOCK = 1 << 20
#: Bytes of phrases that are parsed and put in order at once, unless a single key has more.
COMPARED = 1 << 22
#: Bytes of a key's phrases from which on they are dealt out in parts of about this size.
PART = 1 << 18


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima that run within blocks."""
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first and last-plus-one string starts of a text's phrases, and whether a key recurs within."""
    keys, starts, ends, again = [], [], [], []
    short = min(SHORT, length)
    for first in range(0, max(len(text) - length + 1, 0), BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - first), first)
        hashes = string_hashes(data, short)
        least = sliding_minimum(hashes, length - short + 1)
        edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
        own = least[edges[:-1]]
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        keys.append(own)
        starts.append(edges[:-1] + first)
        ends.append(edges[1:] + first)
        again.append(np.searchsorted(ranked, own, "right") - np.searchsorted(ranked, own, "left") > 1)
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else empty for x in (keys, starts, ends, again))


def tallied(part: pa.Table, length: int) -> pa.Table:
    """How often each string starts in one part of a key's phrases."""
    key, number = part["key"][0].as_py(), part["part"][0].as_py()
    hashes = np.concatenate([string_hashes(np.frombuffer(c, np.uint8), length) for c in part["context"].to_pylist()])
    strings, counts = np.unique(hashes, return_counts=True)
    return pa.table({"key": pa.array(np.full(len(strings), key), pa.int64()), "part": pa.array(np.full(len(strings), number), pa.int64()), "string": pa.array(strings.view(np.int64)), "n": pa.array(counts, pa.int64())})


def spans_in_part(part: pa.Table, elsewhere: pa.Table, length: int) -> pa.Table:
    """The repeated ranges of one part, given its strings that occur in other parts."""
    found = []
    contexts, known = part["context"].to_pylist(), elsewhere["string"].to_numpy().view(np.uint64)
    for doc, start, context, within in zip(part["doc_id"].to_pylist(), part["start"].to_pylist(), contexts, repeated_starts(contexts, length)):
        marked = within | np.isin(string_hashes(np.frombuffer(context, np.uint8), length), known)
        found += [(doc, start + a, start + b - 1 + length) for a, b in zip(*runs(marked))]
    return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("doc_id", "start", "end"))})


def spans_of_common_keys(cut: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end`` of what is repeated in ``cut(doc_id, key, part, start, context)``."""
    counts = written(cut.groupBy("key", "part").applyInArrow(lambda part: tallied(part, length), "key long, part long, string long, n long"), "string-counts")
    repeated = counts.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    elsewhere = counts.where("n = 1").join(repeated, "string", "left_semi").select("key", "part", "string")
    both = cut.groupBy("key", "part").cogroup(elsewhere.groupBy("key", "part"))
    return both.applyInArrow(lambda part, elsewhere: spans_in_part(part, elsewhere, length), "doc_id long, start long, end long")


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked, [0]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, spans, kept``: the removed byte ranges of each document and what is left of it.

    A byte goes if a string of ``length`` bytes over it also starts at another place of the
    corpus, be it in the same document. Strings never cross documents. Only documents that
    lose something have a row; null and shorter texts lose nothing. ``doc_id`` is an integer
    and tells documents apart. ``length`` must exceed the few bytes of a trigger.
    """
    if length <= TRIGGER:
        raise ValueError(f"length must be greater than {TRIGGER}")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).where(F.octet_length("text") >= length)
    phrase = pa.struct([("key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("again", pa.bool_())])

    @F.arrow_udf("array<struct<key: long, start: long, end: long, again: boolean>>")
    def parse(text: pa.Array) -> pa.Array:
        found = [phrases(t, length) for t in text.to_pylist()]
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(4)]
        columns[0] = columns[0].astype(np.uint64).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c.astype(bool) if i == 3 else c) for i, c in enumerate(columns)], fields=list(phrase)))

    parsed = written(docs.select("doc_id", F.explode(parse("text")).alias("p")).select("doc_id", "p.*"), "phrases")
    recurring = parsed.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again"), F.sum(F.col("end") - F.col("start") + length).alias("size"))
    recurring = recurring.where("n > 1 or again").select("key", F.ceil(F.col("size") / PART).alias("parts"))
    own = parsed.join(recurring, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "key", "parts"))).alias("phrases"))
    own = written(own, "recurring-phrases")
    texts = written(matching(docs, own).join(own, "doc_id"), "texts-with-repeats")
    cut = texts.select("doc_id", F.explode("phrases").alias("p"), "text").select(
        "doc_id", "p.key", "p.parts", "p.start", F.substring("text", (F.col("p.start") + 1).cast("int"), (F.col("p.end") - F.col("p.start") + length - 1).cast("int")).alias("context")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, key, start, context, size = [], [], [], [], 0

        def found(n: int) -> pa.RecordBatch:
            out = [(d, s + a, s + b - 1 + length) for d, s, marked in zip(doc[:n], start[:n], repeated_starts(context[:n], length)) for a, b in zip(*runs(marked))]
            return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(3)], ["doc_id", "start", "end"])

        for batch in batches:
            for held, column in zip((doc, key, start, context), batch.columns):
                held += column.to_pylist()
            size = sum(map(len, context))
            whole = next((i for i in range(len(key) - 1, 0, -1) if key[i] != key[i - 1]), 0)
            if size > COMPARED and whole:  # the last key may go on in the next batch
                yield found(whole)
                for held in (doc, key, start, context):
                    del held[:whole]
        if doc:
            yield found(len(doc))

    part = F.pmod(F.xxhash64("doc_id", "start"), "parts").alias("part")
    common = written(cut.where("parts > 1").select("doc_id", "key", part, "start", "context"), "common-phrases")
    spans = cut.where("parts = 1").select("doc_id", "key", "start", "context").repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc_id long, start long, end long")
    if not common.isEmpty():
        spans = spans.unionByName(spans_of_common_keys(common, length))
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove(text: pa.Array, found: pa.Array) -> pa.Array:
        spans, kept = [], []
        for t, places in zip(text.to_pylist(), found.to_pylist()):
            merged: list[dict[str, int]] = []
            for p in places:
                if merged and p["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], p["end"])
                else:
                    merged.append(dict(p))
            edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(t)]
            spans.append(merged)
            kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.StructArray.from_arrays([pa.array(spans, span), pa.array(kept, pa.binary())], ["spans", "kept"])

    return texts.select("doc_id", "text").join(written(spans, "spans"), "doc_id").select("doc_id", remove("text", "found").alias("r")).select("doc_id", "r.*")
