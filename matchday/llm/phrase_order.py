"""Repeated strings among some texts, by prefix-free parsing.

Texts are cut where a rolling hash of a few bytes hits a trigger, so equal passages are cut
alike. Each phrase runs to the end of the trigger that starts the next one; no phrase's rest
is then the beginning of another's. The distinct phrases form a dictionary, the texts a much
shorter parse. Sorting the rests of phrases and the rests of the parse gives the order of all
text positions: first by the rest of the phrase, then by what follows in the parse. Equal
strings are neighbours there. Of text that comes back whole, only one copy is put in order.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a trigger, and how many high bits of its hash are zero: a phrase in 64 bytes.
TRIGGER, ZEROS = 8, 6
BASE = 0xD1342543DE82EF95
VALUES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on, by doubling."""
    hashes, have, out, done, at = VALUES[data], 1, None, 0, length
    while at:
        if at & 1:
            if out is None:
                out = hashes
            else:
                n = len(hashes) - done
                out = _joined(out[:n], hashes[done : done + n], have) if n > 0 else out[:0]
            done += have
        at >>= 1
        if at:
            hashes = _joined(hashes[: max(len(hashes) - have, 0)], hashes[have:], have)
            have *= 2
    return out[: max(len(data) - length + 1, 0)]


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    x = (left ^ (left >> np.uint64(29))) * np.uint64(BASE) + right + np.uint64(size)
    return x ^ (x >> np.uint64(32))


def suffix_ranks(keys: np.ndarray, left: np.ndarray, seen: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes by at least ``depth`` symbols, and each one's rank; equal ones share it.

    ``keys`` order the suffixes by their first ``seen`` symbols and by whether more follow;
    ``left`` counts the symbols to the end. Each step doubles what is compared.
    """
    slots = np.arange(len(keys))
    order = np.argsort(keys)
    fresh = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, slots, 0))
    while seen < depth:
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)) & (left[order] > seen))
        if not len(tied):
            break
        at = order[tied]
        pair = rank[at] * len(keys) + rank[at + seen]
        inner = np.argsort(pair)
        at, pair = at[inner], pair[inner]
        order[tied], fresh[tied] = at, np.append(True, pair[1:] != pair[:-1])
        rank[at] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        seen *= 2
    return order, rank


def words_of(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy of the data."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def common_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on are equal, up to ``most``."""
    out, open_ = np.full(len(a), most, np.int64), np.arange(len(a))
    steps = np.uint64(1) << np.arange(56, -1, -8, dtype=np.uint64)
    for done in range(0, most, 8):
        differ = words[a[open_] + done].astype(np.uint64) ^ words[b[open_] + done].astype(np.uint64)
        ended = differ != 0
        out[open_[ended]] = done + (differ[ended][:, None] < steps).sum(axis=1)
        open_ = open_[~ended]
        if not len(open_):
            break
    return np.minimum(out, most)


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low + 1 : high + 1]`` for each pair, from minima of powers of two."""
    out, span = np.full(len(low), np.iinfo(values.dtype).max, values.dtype), high - low
    level, size = values, 1
    while len(low) and size <= span.max():
        fits = np.flatnonzero((span >= size) & (span < 2 * size))
        out[fits] = np.minimum(level[low[fits] + 1], level[high[fits] + 1 - size])
        level, size = np.minimum(level[:-size], level[size:]), 2 * size
    return out


def counted_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes occur twice among all.

    Exact to the byte. No text is shorter than ``length``, which is greater than ``TRIGGER``.
    """
    texts_end = np.cumsum([len(t) for t in texts])
    joined = b"".join(texts)
    data = np.frombuffer(joined + bytes(length + 8), np.uint8)

    # phrases: [first, stop) is a phrase's own part, [first, tail) includes the next trigger
    cuts = np.flatnonzero(string_hashes(data[: len(joined)], TRIGGER) >> np.uint64(64 - ZEROS) == 0)
    cuts = cuts[cuts + TRIGGER <= texts_end[np.searchsorted(texts_end, cuts, "right")]]
    first = np.union1d(np.append(0, texts_end[:-1]), cuts)
    first = first[first < len(joined)]
    stop = np.append(first[1:], len(joined))
    text_end = texts_end[np.searchsorted(texts_end, first, "right")]
    tail = np.where(stop == text_end, stop, stop + TRIGGER)
    phrases = [joined[a:b] for a, b in zip(first.tolist(), tail.tolist())]
    alphabet = sorted(set(phrases))
    number = {p: n for n, p in enumerate(alphabet)}
    phrase = np.array([number[p] for p in phrases], np.int64)

    # the parse's suffixes, and how many bytes neighbours share
    to_end = np.searchsorted(first, text_end) - np.arange(len(first))
    parse, place = suffix_ranks(phrase * 2 + (to_end > 1), to_end, 1, length)
    shared = np.zeros(len(parse) + 1, np.int32)
    a, b = parse[:-1], parse[1:]
    shared[1:-1] = np.minimum(common_bytes(words_of(data), first[a], first[b], length), np.minimum(text_end[a] - first[a], text_end[b] - first[b]))
    shared[1:-1][place[a] == place[b]] = length
    best = np.empty(len(parse), np.int32)
    best[parse] = np.maximum(shared[:-1], shared[1:])

    # what follows a phrase and the phrase itself come back: all strings that start in it do
    back = np.bincount(place, minlength=len(place))[place] > 1
    marked = np.repeat(back, stop - first)

    # one copy of each; a string that starts in a phrase comes back only if enough after it does
    one = parse[place[parse] == np.arange(len(parse))]
    following = np.where(stop[one] == text_end[one], 0, best[np.minimum(one + 1, len(best) - 1)])
    one = one[(stop[one] - first[one] + following >= length) | (tail[one] - first[one] >= length)]

    # the suffixes of these copies' phrases; those that agree in ``length`` bytes count as equal
    used = np.unique(phrase[one])
    dictionary = [alphabet[n] for n in used.tolist()]
    sizes = np.array([len(p) for p in dictionary], np.int64)
    begin = np.zeros(len(alphabet), np.int64)
    begin[used] = np.cumsum(sizes) - sizes
    words = words_of(np.frombuffer(b"".join(dictionary) + bytes(length + 8), np.uint8))
    left = np.repeat(sizes, sizes) - counted_up(sizes)
    unused = (8 * (8 - np.minimum(left, 7))).astype(np.uint64)
    keys = words[: len(left)].astype(np.uint64) >> unused << unused | np.minimum(left, 8).astype(np.uint64)
    order, rank = suffix_ranks(keys, left, 7, length)
    differs = rank[order[1:]] != rank[order[:-1]]
    both_long = np.flatnonzero(differs & (left[order[1:]] >= length) & (left[order[:-1]] >= length))
    differs[both_long] = common_bytes(words, order[both_long], order[both_long + 1], length) < length
    rest = np.zeros(len(order), np.int64)
    rest[order[1:]] = np.cumsum(differs)

    # all positions in these copies, in order
    own = stop[one] - first[one]
    offset, k = counted_up(own), np.repeat(one, own)
    fits = first[k] + offset + length <= text_end[k]
    offset, k = offset[fits], k[fits]
    suffix = begin[phrase[k]] + offset
    met = np.bincount(rest[suffix], minlength=1)[rest[suffix]] > 1
    offset, k, suffix = offset[met], k[met], suffix[met]
    inside = left[suffix] >= length
    follows = np.where(inside, 0, place[np.minimum(k + 1, len(place) - 1)])
    order = np.argsort(rest[suffix] * len(place) + follows)
    offset, k, suffix, inside, follows = (x[order] for x in (offset, k, suffix, inside, follows))
    pairs = np.flatnonzero(rest[suffix[1:]] == rest[suffix[:-1]])
    ahead = stop[k[pairs]] - first[k[pairs]] - offset[pairs]
    equal = pairs[inside[pairs] | (ahead + least_between(shared, follows[pairs], follows[pairs + 1]).astype(np.int64) >= length)]
    at = first[k] + offset
    marked[at[equal]] = marked[at[equal + 1]] = True
    return [marked[end - len(t) : max(end - length + 1, end - len(t))] for t, end in zip(texts, texts_end.tolist())]
