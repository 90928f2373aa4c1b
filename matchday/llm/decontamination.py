"""Find passages of benchmark items in training texts with an FM-index per shard.

A shard is one batch of documents. Its words become numbers, and only runs of words
that the benchmark uses, at least as long as the shortest phrase, enter the index: no
other place can hold a phrase. Phrases are searched backwards through the ranks of a
wavelet matrix, places come from sampled suffix positions, and overlapping places merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import let_go

#: Words in one index; a longer document has an index of its own.
SHARD_WORDS = 4_000_000
#: Characters of benchmark text that are searched for at once.
BLOCK_CHARS = 16_000_000
#: ASCII letters in lower case, digits and bytes of other characters stay; all else parts words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class FmIndex:
    """Counts and locates patterns in a sequence of numbers from 1 up."""

    def __init__(self, sequence: np.ndarray, every: int = 8):
        text = np.append(sequence, 0).astype(np.int64)
        self.n, order = len(text), self._suffixes(text)
        last = text[order - 1]
        self.levels = max(int(text.max()).bit_length(), 1)
        counts = np.bincount(text, minlength=(1 << self.levels) + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.ones, self.zeros, rest = [], [], last
        for level in range(self.levels - 1, -1, -1):
            bits = rest >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(self.n - int(bits.sum()))
            rest = np.concatenate([rest[bits == 0], rest[bits == 1]])
        self.last = last
        self.sampled = np.where(order % every == 0, order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """The suffix array, by doubling the length that the ranks tell apart."""
        rank, n, step = text, len(text), 1
        while True:
            second = np.zeros(n, np.int64)
            if step < n:
                second[:-step] = rank[step:] + 1
            key = rank * (max(n, int(rank.max()) + 1) + 2) + second
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed text."""
        low, high = np.zeros_like(upto), upto
        for ones, zeros, level in zip(self.ones, self.zeros, range(self.levels - 1, -1, -1)):
            one = symbol >> level & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place, in suffix order, of each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n)
        for symbol in patterns.T[::-1]:
            known = symbol < 1 << self.levels
            symbol = np.where(known, symbol, 0)
            start = self.before[symbol]
            low, high = start + self.rank(symbol, low), start + self.rank(symbol, high)
            high = np.where(known, high, low)
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the sequence of places in suffix order."""
        places, steps, found = places.copy(), np.zeros(len(places), np.int64), np.full(len(places), -1)
        open_ = np.arange(len(places))
        while len(open_):
            at = self.sampled[places[open_]]
            done = at >= 0
            found[open_[done]] = at[done] + steps[open_[done]]
            open_ = open_[~done]
            symbol = self.last[places[open_]]
            places[open_] = self.before[symbol] + self.rank(symbol, places[open_])
            steps[open_] += 1
        return found


@dataclass(frozen=True)
class Phrases:
    """Phrases of benchmark items: word numbers by phrase length, with each phrase's items."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @staticmethod
    def of(items: list[tuple[str, bytes]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [numbers.setdefault(w, len(numbers) + 2) for w in words_of(text)]
            for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
                found.setdefault(tuple(ids[start : start + window]), set()).add(item)
        by_length = {}
        for length in sorted({len(p) for p in found}):
            own = [p for p in found if len(p) == length]
            by_length[length] = (np.array(own, np.int64), [sorted(found[p]) for p in own])
        return Phrases(numbers, by_length)


def search_shard(ids: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, list[tuple[int, list[str]]]]:
    """Words of a shard inside any phrase, and the (position, items) of each occurrence.

    ``ids`` has 0 for words that no phrase uses and between documents.
    """
    hit = np.zeros(len(ids) + 1, np.int64)
    shortest = min(phrases.by_length, default=0)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= max(shortest, 1)
    if not shortest or not long.any():
        return hit[:-1] > 0, []
    keep = np.zeros(len(ids) + 2, np.int64)
    np.add.at(keep, starts[long], 1)
    np.add.at(keep, ends[long] + 1, -1)
    at = np.flatnonzero(np.cumsum(keep)[: len(ids)])
    sequence = np.where(ids[at] > 0, ids[at], 1)
    index, found = FmIndex(sequence), []
    for length, (patterns, items) in phrases.by_length.items():
        low, high = index.search(patterns)
        some = np.flatnonzero(high > low)
        which = np.repeat(some, (high - low)[some])
        offset = np.arange(len(which)) - np.repeat(np.cumsum((high - low)[some]) - (high - low)[some], (high - low)[some])
        places = at[index.locate(low[which] + offset)]
        np.add.at(hit, places, 1)
        np.add.at(hit, places + length, -1)
        found += [(int(p), items[w]) for p, w in zip(places, which)]
    return np.cumsum(hit)[:-1] > 0, found


def spans_of(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def shard_results(texts: list[bytes | None], blocks: list[Phrases]) -> Iterator[tuple[int, int, list[str], list[dict[str, int]]]]:
    """For each text: words, hit words, items found and the spans of hit words."""
    documents = [words_of(t) for t in texts]
    lengths = np.array([len(d) for d in documents], np.int64)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    hit, items = np.zeros(first[-1], bool), [set() for _ in texts]
    for phrases in blocks:
        ids = np.zeros(first[-1], np.int64)
        number = phrases.numbers.get
        for start, words in zip(first, documents):
            ids[start : start + len(words)] = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        own, found = search_shard(ids, phrases)
        hit |= own
        for doc, (_, names) in zip(np.searchsorted(first, [p for p, _ in found], "right") - 1, found):
            items[doc].update(names)
    for doc, start in enumerate(first[:-1]):
        own = hit[start : start + lengths[doc]]
        yield int(lengths[doc]), int(own.sum()), sorted(items[doc]), spans_of(own) if own.any() else []


def phrase_blocks(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark's phrases in broadcast blocks of bounded size; the driver holds one at a time."""
    context, blocks, items, chars = benchmark.sparkSession.sparkContext, [], [], 0
    rows = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        items.append((row.item, bytes(row.text)))
        chars += len(row.text)
        if chars > BLOCK_CHARS:
            blocks.append(context.broadcast(Phrases.of(items, window)))
            items, chars = [], 0
    return blocks + [context.broadcast(Phrases.of(items, window))] if items or not blocks else blocks


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` with ``n_words, n_hit, items, spans, contaminated``.

    A phrase is ``window`` consecutive words of an item, or all words of a shorter one.
    ``spans`` are the word ranges that phrases cover; a document is contaminated if they
    make up at least one in ``one_in`` of its words. Words are runs of ASCII letters in any case,
    digits and non-ASCII characters. Null and empty texts have no words; an empty
    benchmark hits nothing; equal items all count.
    """
    blocks = phrase_blocks(benchmark, window)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:int, end:int>>")
    def search(text: pa.Array) -> pa.Array:
        let_go()
        phrases = [b.value for b in blocks]
        texts, out, start, size = text.cast(pa.binary()).to_pylist(), [], 0, 0
        for i, t in enumerate(texts):
            size += len(t) // 4
            if size >= SHARD_WORDS or i == len(texts) - 1:
                out += shard_results(texts[start : i + 1], phrases)
                start, size = i + 1, 0
        return pa.array([dict(zip(("n_words", "n_hit", "items", "spans"), r)) for r in out], kind)

    columns = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans", "contaminated")]
    found = docs.withColumn("_found", search(F.coalesce(F.col("text"), F.lit(""))))
    return found.select(*columns, "_found.*").withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
