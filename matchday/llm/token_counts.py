"""Exact token counts of whole texts, without moving a single word between tasks.

GPT-2's split pattern never joins characters across a lone space between two visible
characters, nor across a lone line break. So a text is cut there, and the counts of its
units add up. Two lookups
serve a unit: a broadcast table of the corpus's most frequent units, and a cache that
each worker fills by encoding what it has not seen.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import kept
from matchday.llm.words_bpe import WordBpe, WordCache

#: Longer units don't enter the broadcast table.
LONGEST_STORED = 64
#: Units in the broadcast table, and those that each task names as its most frequent.
FREQUENT, PER_TASK = 50_000, 20_000
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Stands for a unit that touches other white space, so that the text needs LONE_SPACE.
UNCLEAN = -(1 << 60)


def special_strings(tokenizer_json: str) -> list[str]:
    """The added tokens that the library recognises inside a text."""
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


class UnitCounter:
    """Counts the tokens of texts; ``frequent`` maps units (after a space) to counts."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        special = sorted(special_strings(tokenizer_json), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.plain, self.spaced = WordBpe(tokenizer_json), WordBpe(tokenizer_json, " ")
        self.frequent, self.cache = frequent, WordCache(self.unit)

    def unit(self, unit: str) -> int:
        """Tokens of a unit that stands after a space; far below 0 if it touches white space."""
        if unit in self.frequent:
            return self.frequent[unit]
        return len(self.spaced.ids(unit)) // 4 if unit and not unit[0].isspace() and not unit[-1].isspace() else UNCLEAN

    def segment(self, text: str) -> int:
        """Tokens of a text without special strings. A lone line break is one token."""
        total = text.count("\n")
        for line in text.split("\n"):
            first, *units = line.split(" ")
            if not first or first[0].isspace() or first[-1].isspace():
                return self.by_pattern(text)
            total += len(self.plain.ids(first)) // 4 + sum(map(self.cache.__getitem__, units))
        return total if total >= 0 else self.by_pattern(text)

    def by_pattern(self, text: str) -> int:
        """For texts with runs of white space: cut only at lone spaces."""
        first, *units = LONE_SPACE.split(text)
        last = len(self.spaced.ids(units.pop())) // 4 if units else 0  # white space may end it
        return len(self.plain.ids(first)) // 4 + sum(map(self.cache.__getitem__, units)) + last

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self.segment(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.segment(p) for p in parts if p)


def frequent_units(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """The corpus's most frequent units, from every text.

    Each task counts its own units and passes on its most frequent ones, at most
    PER_TASK; only these short lists are summed across tasks.
    """

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for line in (text or "").split("\n"):
                    counts.update(line.split(" ")[1:])
            if len(counts) > 10 * PER_TASK:
                counts = Counter(dict(counts.most_common(5 * PER_TASK)))
        best = [(u, n) for u, n in counts.most_common(PER_TASK) if n > 1 and u and len(u) <= LONGEST_STORED and not u[0].isspace() and not u[-1].isspace()]
        yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())], ["unit", "n"])

    found = docs.select("text").mapInArrow(top, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return [r.unit for r in found.orderBy(F.desc("n"), "unit").limit(size).select("unit").collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer_path`` is a ``tokenizers`` file with GPT-2's byte-level split. Counts are
    those of the library for the whole text, special strings included. A null text counts
    as empty; repeated rows are counted each; an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = json.loads(tokenizer_json)
    if kind["pre_tokenizer"].get("type") != "ByteLevel" or kind["pre_tokenizer"].get("add_prefix_space") or kind["normalizer"]:
        raise ValueError("count_tokens needs a byte-level tokenizer without normaliser or prefix space")
    units = frequent_units(docs)
    lengths = map(UnitCounter(tokenizer_json, {}).unit, units)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, dict(zip(units, lengths))))
    key = uuid.uuid4().hex

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(key, lambda: UnitCounter(*shared.value))
        for batch in batches:
            yield pa.array([counter.count(t) for t in batch.to_pylist()], pa.int64())

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
