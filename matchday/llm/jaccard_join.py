"""Link texts whose sets of word shingles overlap, and group them, without losing a link.

Two sets as similar as asked share one of their first shingles in any common order. So
documents meet in tiles: one tile for each such shingle, rare shingles first, walked in
order of set size. In a tile, the bit counts of hashed bitmaps bound an overlap from
above; what passes is settled by intersecting sorted arrays. Pairs that are connected
already need no comparison, which keeps large groups of copies linear. Crowded tiles are
dealt out in blocks by cluster and size, and each task compares one pair of blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import let_go, matching, small_batches, written
from matchday.operators.graph import connected_components

#: Buckets in which shingles are counted, to tell the very common ones from the rest.
BUCKETS = 1 << 18
#: Least bits of a bitmap. Larger sets have more, at least two for each shingle: a full bitmap tells nothing.
BITS = 4096
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A random odd number stands for each byte; capitals share those of small letters.
VALUES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
VALUES[65:91] = VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 18
#: Documents of a tile from which on it is dealt out in blocks of about this many.
CROWD = 512


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


UP, DOWN = _powers(BASE, BLOCK + 1), _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over all its 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in which ASCII letters count alike in any case."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    out, first = [], 0
    while first < len(starts):  # blocks of whole words; a longer word is a block of its own
        last = max(int(np.searchsorted(ends, starts[first] + BLOCK, "right")), first + 1)
        low, high = starts[first], ends[last - 1]
        up, down = (UP, DOWN) if high - low <= BLOCK else (_powers(BASE, high - low + 1), _powers(pow(BASE, -1, 1 << 64), high - low + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data[low:high]] * up[: high - low])])
        a, b = starts[first:last] - low, ends[first:last] - low
        out.append(mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)))
        first = last
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted set of hashed shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    count = max(len(words) - width + 1, 1)
    total = np.full(count, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        total = mixed(total + words[k : k + count])
    return np.unique(total)


def bitmap(hashes: np.ndarray) -> bytes:
    size = max(BITS, 1 << (2 * len(hashes) - 1).bit_length()) if len(hashes) else BITS
    bits = np.zeros(size, np.uint8)
    bits[(hashes & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


class Bitmaps:
    """Bitmaps of several sizes. A larger one is folded to the size of a smaller one before they are compared."""

    def __init__(self, bitmaps: list[bytes]):
        self.width = np.array([len(b) // 8 for b in bitmaps], np.int64)
        self.place, self.rows = np.zeros(len(bitmaps), np.int64), {}
        for width in np.unique(self.width):
            own = np.flatnonzero(self.width == width)
            self.place[own] = np.arange(len(own))
            self.rows[width] = np.frombuffer(b"".join(bitmaps[i] for i in own), np.uint64).reshape(len(own), width)

    def of(self, at: np.ndarray, width: int, folded: int) -> np.ndarray:
        rows = self.rows[width][self.place[at]]
        while rows.shape[1] > folded:
            half = rows.shape[1] // 2
            rows = rows[:, :half] | rows[:, half:]
        return rows

    def differ(self, at: np.ndarray, other: Bitmaps, there: np.ndarray) -> np.ndarray:
        """How many bits differ between each of ``at`` and its partner in ``there`` (or the only one there)."""
        out, there = np.zeros(len(at), np.int64), np.broadcast_to(there, len(at))
        widths = self.width[at] << 32 | other.width[there]
        for both in np.unique(widths):
            own, mine, theirs = np.flatnonzero(widths == both), both >> 32, both & 0xFFFFFFFF
            single = there[own[:1]] if (there == there[0]).all() else there[own]
            x = self.of(at[own], mine, min(mine, theirs)) ^ other.of(single, theirs, min(mine, theirs))
            out[own] = np.bitwise_count(x).sum(axis=1, dtype=np.int64)
        return out


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """For each bucket of shingles, how far above the mean its count is, in powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                np.add.at(counts, (shingles(text, width) % np.uint64(BUCKETS)).astype(np.int64), 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())], ["bucket", "n"])

    with small_batches(docs.sparkSession):
        sums = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return np.clip(np.log2(counts / max(counts.mean(), 1) + 1), 0, 15).astype(np.uint8)


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bits`` and ``prefix``, the shingles that open tiles."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bits", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    @F.arrow_udf("n_shingles long, digest binary, bits binary, prefix array<long>")
    def sign(text: pa.Array) -> pa.Array:
        let_go()
        out = []
        for t in text.cast(pa.binary()).to_pylist():
            s = shingles(t, width)
            order = np.argsort((common.value[(s % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64) << np.uint64(60)) | (s >> np.uint64(4)), kind="stable")
            first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            out.append((len(s), hashlib.sha256(s.tobytes()).digest()[:16], bitmap(s), s[order[:first]].view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [()] * 4, kind)], fields=list(kind))

    return docs.select("doc_id", sign(F.coalesce(F.col("text"), F.lit(""))).alias("s")).select("doc_id", "s.*")


def shared_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``tile``, those whose tile has another row."""
    last, shared = None, False  # the last row so far, and whether the one before has its tile
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        tiles = table["tile"].to_numpy()
        same = tiles[1:] == tiles[:-1]
        keep = np.concatenate([[shared], same]) | np.concatenate([same, [False]])
        yield from table.slice(0, len(tiles) - 1).filter(pa.array(keep[:-1])).to_batches()
        last, shared = batch.slice(batch.num_rows - 1), bool(keep[-1])
    if shared:
        yield last


def block_pairs(rows: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """``tile, x, y, block, doc_id``: the documents of each pair of blocks that may hold a new link.

    ``rows(tile, doc_id, n_shingles, cluster)`` are those of the tiles ``crowded(tile, n)``. A
    large cluster has blocks of its own, which are never compared with each other.
    """
    large = written(rows.groupBy("tile", "cluster").agg(F.count("*").alias("own")).where(F.col("own") > CROWD), "large-clusters")
    others = crowded.join(large.groupBy("tile").agg(F.sum("own").alias("taken")), "tile", "left")
    others = others.select("tile", F.ceil((F.col("n") - F.coalesce("taken", F.lit(0)) + 1) / CROWD).alias("parts"))
    # neither table has more than one row for each CROWD rows of the tiles
    rows = rows.join(F.broadcast(others), "tile").join(F.broadcast(large), ["tile", "cluster"], "left")
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent)) if percent < 100 else F.col("n_shingles")
    own = F.xxhash64(F.lit(1), "cluster", band, F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("own") / CROWD)))
    mixed = F.xxhash64(F.lit(0), band, F.pmod(F.xxhash64("cluster"), "parts"))
    rows = written(rows.select("tile", "doc_id", "n_shingles", "cluster", F.when(F.col("own").isNotNull(), own).otherwise(mixed).alias("block")), "blocks")
    facts = {"low": F.min("n_shingles"), "high": F.max("n_shingles"), "first": F.min("cluster"), "last": F.max("cluster")}
    blocks = written(rows.groupBy("tile", "block").agg(*[f.alias(name) for name, f in facts.items()]), "block-facts")
    x, y = (blocks.select("tile", F.col("block").alias(e), *[F.col(name).alias(f"{e}_{name}") for name in facts]) for e in "xy")
    near = (F.col("x_low") * percent <= F.col("y_high") * 100) & (F.col("y_low") * percent <= F.col("x_high") * 100)
    mix = F.least("x_first", "y_first") != F.greatest("x_last", "y_last")
    pairs = x.join(y, "tile").where((F.col("x") <= F.col("y")) & near & mix)
    ends = pairs.select("tile", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return rows.join(ends, ["tile", "block"]).select("tile", "x", "y", "block", "doc_id")


def unlinked_pairs(percent: int):
    """Pairs in each tile, or across two of its blocks, that no link connects yet and whose bitmaps allow the similarity."""

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n_shingles")
        doc, size, cluster, block = (tile[c].to_numpy() for c in ("doc_id", "n_shingles", "cluster", "block"))
        across = key[1] != key[2]
        bits = Bitmaps(tile["bits"].to_pylist())
        left, right = [], []
        for i in range(len(doc) - 1):
            end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))
            new = cluster[i + 1 : end] != cluster[i]
            at = np.flatnonzero(new & (block[i + 1 : end] != block[i]) if across else new) + i + 1
            if not len(at):
                continue
            differ = bits.differ(at, bits, np.array([i]))
            both = size[at] + size[i]
            at = at[(both - differ) // 2 * (100 + percent) >= percent * both]
            left.append(np.full(len(at), doc[i]))
            right.append(doc[at])
        pairs = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right)]
        return pa.table({"src": pa.array(np.minimum(*pairs), pa.int64()), "dst": pa.array(np.maximum(*pairs), pa.int64())})

    return compare


def verified_links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose sets are similar enough, by intersecting sorted arrays."""

    @F.arrow_udf("binary")
    def hashed(text: pa.Array) -> pa.Array:
        let_go()
        return pa.array([shingles(t, width).tobytes() for t in text.cast(pa.binary()).to_pylist()], pa.binary())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        let_go()
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    ends = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id"))
    sets = written(matching(docs, ends).select("doc_id", hashed(F.coalesce(F.col("text"), F.lit(""))).alias("set")), "shingle-sets")
    a, b = (sets.select(F.col("doc_id").alias(end), F.col("set").alias(f"{end}_set")) for end in ("src", "dst"))
    return pairs.join(a, "src").join(b, "dst").where(similar("src_set", "dst_set")).select("src", "dst")


def group_similar(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` / 100. A component is named by its smallest ``doc_id``. Words end at
    ASCII white space, and ASCII letters count alike in any case. Null and empty texts have no
    shingles and stay alone. ``doc_id`` is an integer and tells documents apart.
    """
    docs = docs.select("doc_id", "text")
    signed = written(signatures(docs, width, percent), "signatures")
    # equal sets are one class from here on, under its smallest document
    classes = written(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    firsts = matching(signed, classes.select(F.col("first").alias("doc_id")))
    rows = firsts.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode("prefix").alias("tile"))
    tiles = written(rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(shared_tiles, "doc_id long, tile long"), "tiles")
    heads = tiles.groupBy("tile").agg(F.min("doc_id").alias("src"))
    stars = tiles.join(heads, "tile").where("src != doc_id").select("src", F.col("doc_id").alias("dst")).distinct()
    facts = firsts.select("doc_id", "n_shingles", "bits")
    links = written(verified_links(written(possible(stars, facts, percent), "stars"), docs, width, percent), "links")
    clusters = connected_components(docs.sparkSession, links)
    known = written(facts.join(clusters, facts.doc_id == clusters.node, "left").select("doc_id", "n_shingles", "bits", F.coalesce("cluster", "doc_id").alias("cluster")), "clusters")
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"members{seed}") for seed in (1, 2)]
    open_tiles = tiles.join(known.select("doc_id", "cluster"), "doc_id").groupBy("tile").agg(F.min("cluster").alias("a"), F.max("cluster").alias("b"), F.count("*").alias("n"), *members)
    # a shared passage opens many tiles with the same documents: one of them is enough
    open_tiles = open_tiles.where("a != b and n > 2").groupBy("n", "members1", "members2").agg(F.min("tile").alias("tile")).select("tile", "n")
    open_tiles = written(open_tiles, "open-tiles")
    crowded = open_tiles.where(F.col("n") > CROWD)
    none = F.lit(0).cast("long")
    members = tiles.join(open_tiles.where(F.col("n") <= CROWD), "tile", "left_semi").select("tile", none.alias("x"), none.alias("y"), none.alias("block"), "doc_id")
    if not crowded.isEmpty():
        rows = tiles.join(F.broadcast(crowded), "tile", "left_semi").join(known.drop("bits"), "doc_id")
        members = members.unionByName(block_pairs(written(rows, "crowded-tiles"), crowded, percent))
    rest = members.join(known, "doc_id").groupBy("tile", "x", "y").applyInArrow(unlinked_pairs(percent), "src long, dst long").distinct()
    more = verified_links(written(rest, "pairs"), docs, width, percent)
    clusters = connected_components(docs.sparkSession, links.unionByName(more))
    named = written(classes.join(clusters, classes["first"] == clusters.node, "left").select("digest", F.coalesce("cluster", "first").alias("component_id")), "components")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def possible(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and bitmaps allow the similarity."""

    @F.arrow_udf("boolean")
    def allowed(a: pa.Array, b: pa.Array, both: pa.Array) -> pa.Array:
        at, both = np.arange(len(both)), both.to_numpy()
        differ = Bitmaps(a.to_pylist()).differ(at, Bitmaps(b.to_pylist()), at)
        return pa.array((both - differ) // 2 * (100 + percent) >= percent * both)

    # sizes first: bitmaps are a hundred times as wide, and few pairs are near in size
    a, b = (facts.select(F.col("doc_id").alias(e), F.col("n_shingles").alias(f"{e}_n")) for e in ("src", "dst"))
    near = pairs.join(a, "src").join(b, "dst").where(F.least("src_n", "dst_n") * 100 >= F.greatest("src_n", "dst_n") * percent)
    near = written(near.select("src", "dst", (F.col("src_n") + F.col("dst_n")).alias("both")), "near-sizes")
    a, b = (facts.select(F.col("doc_id").alias(e), F.col("bits").alias(f"{e}_bits")) for e in ("src", "dst"))
    return near.join(a, "src").join(b, "dst").where(allowed("src_bits", "dst_bits", "both")).select("src", "dst")
