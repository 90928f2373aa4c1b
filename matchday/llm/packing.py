"""Pack documents into as few training sequences as possible with a grouping genetic algorithm.

Pieces of documents are dealt into regions of bounded size, and several islands evolve
packings of each region. A child takes whole well-filled sequences from one parent, drops
the sequences of the other parent that hold the same pieces, and best-fits what that
displaced. Between epochs each island receives the best packing of the others.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import compress, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import free_memory, kept, written
from matchday.llm.words_bpe import MARKS, WordBpe

REGION, ISLANDS, EPOCHS = 8192, 2, 2
POPULATION, GENERATIONS = 10, 30
#: Bytes of text that are encoded at once, unless a single text has more.
BLOCK = 4 << 20
#: Token ids that an encoder keeps from one block to the next.
TABLE = 1_500_000
#: Letters that a lower-casing tokenizer turns into one letter each, whatever stands beside them.
LATIN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\xaa\xb5\xba")
#: Arrow and Python also split words at these four, the tokenizer doesn't.
SEPARATORS = "[\x1c-\x1f]"
OTHER_BLANKS = re.compile("[^\\S\x1c-\x1f]+")


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that drop white space.

    Arrow splits a block of texts, numbers its distinct words and parts Latin words from the
    marks behind them. A table holds the ids of such units, so Python only looks at new ones.
    """

    def __init__(self, tokenizer_json: str, most: int = TABLE):
        self.bpe, self.most = WordBpe(tokenizer_json), most
        self.row: dict[str, int] = {}
        self.ids = np.zeros(0, "<u4")
        self.size, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        ends, first = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, done + BLOCK, "right")), first + 1)
            tokens, edges = self._block(texts.slice(first, last - first))
            for a, b in pairwise(edges.tolist()):
                yield tokens[a:b].tobytes()
            first = last

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin and end."""
        if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
            words = pa.array([OTHER_BLANKS.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, size = self._words(coded.dictionary)
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[word])])
        edges = ends[np.cumsum([0, *pc.list_value_length(words).to_pylist()])]
        return ids[ranges((np.cumsum(size) - size)[word], size[word])], edges

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after the other, and how many each has."""
        rest = pc.utf8_ltrim(words, LATIN)
        latin = pc.equal(pc.utf8_rtrim(rest, MARKS), "")
        letters = pc.utf8_rtrim(words, MARKS)
        if self.bpe.normalize:
            letters = pc.utf8_lower(letters)
        units = pa.concat_arrays([pc.if_else(latin, letters, words), pc.if_else(latin, rest, "")]).dictionary_encode()
        row = self._rows(units.dictionary)[units.indices.to_numpy()].reshape(2, -1).T  # a word's letters, then its marks
        size = self.size[row]
        ids = self.ids[ranges((np.cumsum(self.size) - self.size)[row].ravel(), size.ravel())]
        if len(self.ids) > self.most:
            self._forget()
        return ids, size.sum(axis=1)

    def _rows(self, units: pa.Array) -> np.ndarray:
        """Where distinct units stand in the table, which takes in those that it lacks."""
        units, known = units.to_numpy(zero_copy_only=False), len(self.row)
        row = np.fromiter(map(self.row.get, units, repeat(-1)), np.int64, len(units))
        new = units[row < 0].tolist()
        row[row < 0] = np.arange(known, known + len(new))
        self.row.update(zip(new, count(known)))
        ids = list(map(self._new, new))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        self.size = np.concatenate([self.size, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])
        self.uses = np.concatenate([self.uses, np.zeros(len(ids), np.int64)])
        self.uses[row] += 1
        return row

    def _new(self, unit: str) -> bytes:
        # the table keeps what it gets, so Latin letters need no cache of their own
        return self.bpe.ids(unit) if unit.strip(LATIN) or not unit else self.bpe.letters(unit)

    def _forget(self) -> None:
        """Halve the table; units that few blocks used go first."""
        while len(self.ids) > self.most // 2:
            self.uses >>= 1
            stays = self.uses > 0
            self.row = dict(zip(compress(self.row, stays.tolist()), count()))
            self.ids = self.ids[np.repeat(stays, self.size)]
            self.size, self.uses = self.size[stays], self.uses[stays]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    out = np.repeat(start - np.cumsum(size) + size, size)
    out += np.arange(len(out))
    return out


def pieces_of(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents with a closing 0, cut at ``capacity``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(tokenizer_json), uuid.uuid4().hex
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<start: long, length: int, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(key, lambda: WordEncoder(shared.value))
        for batch in batches:
            out = []
            for ids in encoder.encode(batch):
                ids += bytes(4)
                parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                out.append([{"start": i * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for i, p in enumerate(parts)])
            yield pa.array(out, kind)
            del batch, out
        free_memory()

    cuts = docs.select("doc_id", cut(F.coalesce(F.col("text"), F.lit(""))).alias("cuts"))
    return cuts.select("doc_id", F.posexplode("cuts").alias("piece", "cut")).select("doc_id", "piece", "cut.*")


class Packing:
    """Sequences of one region's pieces, with the free places that best fit needs."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.some = 0  # bit f is set if a sequence has f free places

    def add(self, members: list[int], free: int) -> None:
        self.bins.append(members)
        self.free.append(free)
        self._offer(len(self.bins) - 1, free)

    def _offer(self, number: int, free: int) -> None:
        self.by_free[free].append(number)
        self.some |= 1 << free

    def best_fit(self, items: list[int]) -> Packing:
        """Put each item, in turn, where it leaves the least space."""
        for item in items:
            length = self.lengths[item]
            fitting = self.some >> length
            if fitting:
                free = length + (fitting & -fitting).bit_length() - 1
                number = self.by_free[free].pop()
                if not self.by_free[free]:
                    self.some &= ~(1 << free)
                self.bins[number].append(item)
                self.free[number] = free - length
                self._offer(number, free - length)
            else:
                self.add([item], self.capacity - length)
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then more uneven free space."""
        return len(self.bins), -sum(f * f for f in self.free)


def cross(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """Half of b's well-filled sequences, a's sequences without their pieces, the rest by best fit."""
    full = [i for i in range(len(b.bins)) if b.free[i] <= b.capacity // 64]
    taken = [i for i, yes in zip(full, rng.random(len(full)) < 0.5) if yes]
    held = {item for i in taken for item in b.bins[i]}
    child, displaced = Packing(a.lengths, a.capacity), []
    for i in taken:
        child.add(list(b.bins[i]), b.free[i])
    for members, free in zip(a.bins, a.free):
        if held.isdisjoint(members):
            child.add(list(members), free)
        else:
            displaced += [m for m in members if m not in held]
    return child.best_fit(sorted(displaced, key=lambda i: -a.lengths[i]))


def packing_from(numbers: list[int], lengths: list[int], capacity: int) -> Packing:
    members: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for item, number in enumerate(numbers):
        members[number].append(item)
    packing = Packing(lengths, capacity)
    for m in members:
        packing.add(m, capacity - sum(lengths[i] for i in m))
    return packing


def evolve(lengths: list[int], immigrants: list[list[int]], capacity: int, seed: int) -> list[int]:
    """One epoch of an island; returns the sequence of each piece in its best packing.

    Ends early when no packing can have fewer sequences.
    """
    rng, least = np.random.default_rng(seed), -(-sum(lengths) // capacity)
    people = [packing_from(numbers, lengths, capacity) for numbers in immigrants]
    while len(people) < POPULATION and not any(len(p.bins) == least for p in people):
        noise = rng.random(len(lengths)) * (0.02 * len(people) * capacity)
        people.append(Packing(lengths, capacity).best_fit(np.argsort(-(np.array(lengths) + noise), kind="stable").tolist()))
    people.sort(key=Packing.fitness)
    for _ in range(GENERATIONS):
        if len(people[0].bins) == least:
            break
        i, j = rng.permutation(len(people))[:2]
        people = sorted([*people, cross(people[i], people[j], rng), cross(people[0], people[-1], rng)], key=Packing.fitness)[:POPULATION]
    numbers = [0] * len(lengths)
    for number, members in enumerate(people[0].bins):
        for item in members:
            numbers[item] = number
    return numbers


def places(lengths: list[int], numbers: list[int]) -> list[dict[str, int]]:
    """The sequence of each piece and its place there, without gaps."""
    used, out = [0] * (max(numbers) + 1), []
    for length, number in zip(lengths, numbers):
        out.append({"number": number, "offset": used[number]})
        used[number] += length
    return out


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, a row for every piece.

    A document is its token ids and a closing 0. Only documents longer than ``capacity``
    are cut. A null text is an empty one and takes one place; repeated rows are packed each.
    """
    pieces = written(pieces_of(docs, tokenizer_path, capacity), "pieces")
    regions = max(1, -(-pieces.count() // REGION))
    region = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(regions))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    # at most about REGION pieces meet in a row
    rows = written(pieces.groupBy(region.alias("region")).agg(F.sort_array(F.collect_list(item), asc=False).alias("items")), "regions")
    islands = rows.select("region", F.col("items.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    elites = rows.select("region", F.array().cast("array<array<int>>").alias("elites"))

    @F.arrow_udf("array<int>")
    def island(lengths: pa.Array, elites: pa.Array, seed: pa.Array) -> pa.Array:
        epochs = zip(lengths.to_pylist(), elites.to_pylist(), seed.to_pylist())
        return pa.array([evolve(x, e, capacity, s % (1 << 32)) for x, e, s in epochs], pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<number: int, offset: int>>")
    def best_places(lengths: pa.Array, elites: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("number", pa.int32()), ("offset", pa.int32())]))
        return pa.array([places(x, min(e, key=max)) for x, e in zip(lengths.to_pylist(), elites.to_pylist())], kind)

    for epoch in range(EPOCHS):
        # one row for each region and island, dealt out so that each evolves in a task of its own
        evolving = islands.join(elites, "region").repartition(regions * ISLANDS, "region", "island")
        evolved = evolving.select("region", island("lengths", "elites", F.xxhash64("region", "island", F.lit(epoch))).alias("elite"))
        elites = written(evolved.groupBy("region").agg(F.sort_array(F.collect_list("elite")).alias("elites")), "elites")
    placed = rows.join(elites, "region").select("region", "items", best_places("items.length", "elites").alias("places"))
    return placed.select("region", F.explode(F.arrays_zip("items", "places")).alias("p")).select(
        "p.items.doc_id", "p.items.piece", "p.items.start", F.col("p.items.length").cast("long").alias("length"), "p.items.ids_crc32",
        (F.col("region").cast("long") * (1 << 32) + F.col("p.places.number")).alias("sequence_id"),
        F.col("p.places.offset").cast("long").alias("offset"),
    )
