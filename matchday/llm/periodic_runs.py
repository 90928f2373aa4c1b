"""Stretches of text that repeat themselves with a fixed period, as broken crawls leave them.

A run is a stretch of words equal to the words one period before, as long as it goes, and
some periods long. Any run covers points of a grid of its own period, so each period p needs
to look at every n/p-th word only: the harmonic sum keeps that near n log n. How far two
places agree is answered without comparing all words: only suffixes that start at a
difference cover are sorted. Any two places reach a pair of them after a few words, and the
least common prefix between the two in sorted order, from a sparse table, gives the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every distance modulo CYCLE lies between two members of COVER.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
#: SHIFT[a, b] words after places a and b modulo CYCLE, both are in COVER.
_covered = np.isin((np.arange(CYCLE)[:, None] + np.arange(CYCLE)) % CYCLE, COVER)
SHIFT = (_covered[:, None, :] & _covered[None, :, :]).argmax(axis=2)
#: So many equal words in a row are asked for before an extension is worth measuring.
PROBE = 8
#: Documents are searched together up to so many words; a longer one is searched alone.
BLOCK = 1 << 18
GRID = 1 << 21


class Extensions:
    """How many words agree from two places on. The last of ``words`` must be unique."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * CYCLE, -1, words.dtype)])
        n = len(words)
        places = np.arange(n)
        places = places[np.isin(places % CYCLE, COVER)]
        rank = np.full(n + CYCLE, -1, np.int64)
        # Sort by the first CYCLE words, then by twice as many each time: the place that many
        # words later is in the cover again.
        key = np.zeros(len(places), np.int64)
        for k in range(CYCLE):
            key = np.unique(key * (int(self.words.max()) + 2) + self.words[places + k] + 1, return_inverse=True)[1]
        ranks, width = [], CYCLE
        while True:
            rank[places] = key
            ranks.append(rank.copy())
            if not len(key) or key.max() + 1 == len(key):
                break
            key = np.unique(key * (len(key) + 1) + rank[np.minimum(places + width, n)] + 1, return_inverse=True)[1]
            width *= 2
        order = places[np.argsort(key)]
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for known in reversed(ranks):
            same = np.flatnonzero((known[np.minimum(a, n)] == known[np.minimum(b, n)]) & (known[np.minimum(a, n)] >= 0))
            common[same] += width
            a[same] += width
            b[same] += width
            width //= 2
        common += self._compared(a, b, np.full(len(a), CYCLE))
        self.rank = ranks[-1]
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, word by word, ``most`` at most."""
        equal, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max()) if len(most) else 0):
            going = going[most[going] > k]
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            equal[going] += 1
        return equal

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from the places ``a`` and the different places ``b`` on."""
        shift = SHIFT[a % CYCLE, b % CYCLE]
        equal = self._compared(a, b, shift)
        far = np.flatnonzero(equal == shift)
        first, second = self.rank[a[far] + shift[far]], self.rank[b[far] + shift[far]]
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            equal[far[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return equal


def grid(starts: np.ndarray, sizes: np.ndarray, least: int, periods: int):
    """Blocks of (place, period) that meet every run of ``least`` words and ``periods`` periods.

    PROBE words from such a place on equal those one period later.
    """
    counts = np.where(sizes >= least, sizes // periods, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    step = np.maximum(least, periods * period) - period - PROBE + 1
    points = np.maximum(sizes[owner] - period - PROBE, -1) // step + 1
    ends = np.cumsum(points)
    first = 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + GRID, "right")))
        own = points[first:last]
        turn = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(starts[owner[first:last]], own) + turn * np.repeat(step[first:last], own), np.repeat(period[first:last], own)
        first = last


def runs_in(documents: list[list[bytes]], least: int, periods: int) -> list[np.ndarray]:
    """Rows of start, length and smallest period for each document, in this order."""
    sizes = np.array([len(d) for d in documents], np.int64)
    found = [np.zeros((0, 3), np.int64)] * len(documents)
    codes = pa.array([w for d in documents for w in d], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    # Every document lies between words that occur nowhere else.
    starts = np.cumsum(sizes + 1) - sizes
    words = np.empty(len(codes) + len(sizes) + 1, np.int64)
    edges = np.concatenate([[0], starts + sizes])
    inner = np.ones(len(words), bool)
    inner[edges] = False
    words[inner], words[edges] = codes, len(codes) + np.arange(len(edges))
    places, periods_of = [], []
    for at, p in grid(starts, sizes, least, periods):
        for k in range(PROBE):
            same = words[at + k] == words[at + p + k]
            at, p = at[same], p[same]
        places.append(at)
        periods_of.append(p)
    if not sum(map(len, places)):
        return found
    at, p = np.concatenate(places), np.concatenate(periods_of)
    owner = np.searchsorted(starts, at, "right") - 1
    # Only documents with such places are sorted, forwards and backwards.
    kept = np.unique(owner)
    shorter = np.zeros(len(words), bool)
    shorter[0] = True
    for d in kept:
        shorter[starts[d] : starts[d] + sizes[d] + 1] = True
    moved = np.cumsum(shorter) - 1
    words, at = words[shorter], moved[at]
    end = at + p + Extensions(words).common(at, at + p)
    back = len(words) - 1 - at
    start = at + 1 - Extensions(words[::-1]).common(back - p, back)
    long = end - start >= np.maximum(least, periods * p)
    rows = np.stack([start, end - start, p], axis=1)[long]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # The same stretch has every multiple of its period, too; the smallest counts.
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    begins = moved[starts[kept]]
    owner = np.searchsorted(begins, rows[:, 0], "right") - 1
    rows[:, 0] -= begins[owner]
    for i, own in zip(kept, np.split(rows, np.searchsorted(owner, np.arange(1, len(kept))))):
        found[i] = own
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, with one period left of each run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame, least: int = 24, periods: int = 3) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and the ``collapsed`` text without them.

    Words are what white space separates. A run has at least ``least`` words (16 or more) and
    ``periods`` periods (2 or more); it is given by its first word, its length and its
    smallest period, and runs may overlap. ``collapsed`` keeps the first period of every run.
    Null and empty texts have no runs and an empty ``collapsed``; repeated rows get equal
    results, an empty table none. Columns of ``docs`` with these names are replaced.
    """
    if least < 2 * PROBE or periods < 2:
        raise ValueError("runs need at least 16 words and 2 periods")

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        found, short = [], []
        block: list[list[bytes]] = []

        def finish() -> None:
            for words, runs in zip(block, runs_in(block, least, periods)):
                found.append(runs)
                short.append(collapsed(words, runs))
            block.clear()

        size = 0
        for text in texts.cast(pa.binary()):
            words = text.as_py().split()
            if block and size + len(words) > BLOCK:
                finish()
                size = 0
            block.append(words)
            size += len(words)
        finish()
        rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in found])]).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(short, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    columns = [c for c in docs.columns if c not in ("runs", "collapsed")]
    found = F.col("_found")
    return docs.withColumn("_found", search(F.coalesce(F.col("text"), F.lit("")))).select(
        *columns, found.runs.alias("runs"), found.collapsed.alias("collapsed")
    )
