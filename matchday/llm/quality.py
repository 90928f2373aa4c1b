"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look like and
whether they are good decide together. A document's score is the mean probability that
its lines are good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import let_go, written

#: Training takes so many documents of each label, of at most so many bytes each.
SAMPLE, SAMPLE_BYTES = 1500, 20_000
#: Character classes of bytes: letters, capitals, digits, blanks; what is left are symbols.
KINDS = np.zeros((256, 4), np.int32)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
KINDS[65:91, 1] = 1
KINDS[48:58, 2] = 1
KINDS[[9, 13, 32], 3] = 1
FEATURES = 10
#: All lines of a training document share its label. Without a prior, the reward for equal
#: neighbours would grow without end.
PRIOR = 0.01
BLOCK = 1 << 22


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row of FEATURES numbers, most from 0 to 1, for each line."""
    lengths = np.array([len(x) for x in lines], np.int64)
    counts = np.zeros((len(lines), 4))
    start = 0
    while start < len(lines):  # in blocks, for bounded memory
        end = max(start + 1, int(np.searchsorted(np.cumsum(lengths[start:]), BLOCK)) + start)
        data = np.frombuffer(b"\n".join(lines[start:end]) + b"\n", np.uint8)
        firsts = np.concatenate([[0], np.cumsum(lengths[start:end] + 1)[:-1]])
        for kind in range(4):
            counts[start:end, kind] = np.add.reduceat(KINDS[:, kind][data], firsts)
        start = end
    words = np.array([(len(w := x.split()), len(set(w)), len(w[0]) if w else 0) for x in lines], np.float64).reshape(-1, 3)
    size, visible = np.maximum(lengths, 1), np.maximum(lengths - counts[:, 3], 1)
    repeats = np.array([a == b for a, b in zip(lines, [None, *lines])], np.float64)
    return np.stack([
        np.ones(len(lines)), counts[:, 0] / visible, counts[:, 1] / np.maximum(counts[:, 0], 1), counts[:, 2] / visible,
        (visible - counts[:, 0] - counts[:, 2]) / visible, np.minimum(visible / np.maximum(words[:, 0], 1), 20) / 20,
        words[:, 1] / np.maximum(words[:, 0], 1), np.log1p(words[:, 0]) / 8, np.log1p(size) / 10, repeats,
    ], axis=1)


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its document.

    ``first`` marks the first line of each document.
    """
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.concatenate([features, before, after], axis=1)


def _message(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log odds that a line is good, seen from its neighbour's log odds."""
    return np.logaddexp(odds + stay[0], 0) - np.logaddexp(odds, stay[1])


def messages(nodes: np.ndarray, lengths: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the lines before and after each line say of it, as log odds that it is good.

    ``nodes`` are log odds of all documents' lines in turn, ``lengths`` counts the lines of
    each document, ``stay`` rewards two good and two bad lines in a row. Works on all
    documents at once, line by line.
    """
    order = np.argsort(-lengths, kind="stable")
    first, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
    forward, backward = np.zeros(len(nodes)), np.zeros(len(nodes))
    for k, n in enumerate(running[1:], 1):
        at = first[:n] + k
        forward[at] = _message(forward[at - 1] + nodes[at - 1], stay)
        at = first[:n] + sizes[:n] - 1 - k
        backward[at] = _message(backward[at + 1] + nodes[at + 1], stay)
    return forward, backward


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def marginals(nodes: np.ndarray, lengths: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Forward-backward probabilities that each line is good (see :func:`messages`)."""
    return chance(nodes + sum(messages(nodes, lengths, stay)))


def alike(before: np.ndarray, after: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Probabilities that two neighbouring lines are both good, and both bad.

    ``before`` and ``after`` are the log odds of the two, each without what the other says.
    """
    odds = np.stack([before + after + stay[0], np.full(len(before), stay[1]), before, after])
    odds = np.exp(odds - odds.max(axis=0))
    return odds[:2] / odds.sum(axis=0)


@dataclass
class LineField:
    """Weights of the field, and how a document's mean turns into its score."""

    weights: np.ndarray
    stay: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def means(self, texts: list[bytes | None]) -> np.ndarray:
        documents = [(t or b"").split(b"\n") for t in texts]
        lengths = np.array([len(d) for d in documents], np.int64)
        lines = [x for d in documents for x in d]
        if not lines:
            return np.zeros(0)
        starts = np.cumsum(lengths) - lengths
        first = np.zeros(len(lines), bool)
        first[starts] = True
        good = marginals(with_neighbours(line_features(lines), first) @ self.weights, lengths, self.stay)
        sizes = np.array([len(x) + 1 for x in lines], np.float64)
        return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """From 0 to 1, higher for better documents; 0 without visible text."""
        slope, offset = self.scale
        odds = slope * (self.means(texts) - 0.5) + offset
        return np.where([bool(t and t.strip()) for t in texts], 1 / (1 + np.exp(-odds)), 0.0)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 300) -> LineField:
    """Maximise the likelihood of lines that take their document's label, by Adam's method."""
    documents = [t.split(b"\n") for t in texts]
    lengths = np.array([len(d) for d in documents], np.int64)
    field = LineField(np.zeros(3 * FEATURES), np.zeros(2))
    if not len(texts):
        return field
    starts = np.cumsum(lengths) - lengths
    first = np.zeros(lengths.sum(), bool)
    first[starts] = True
    x = with_neighbours(line_features([line for d in documents for line in d]), first)
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.repeat(np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / lengths, lengths)
    y = np.repeat(labels, lengths)
    inner = np.flatnonzero(~first)  # lines with one before them
    known = np.stack([y[inner] * y[inner - 1], (1 - y[inner]) * (1 - y[inner - 1])])
    mean, square = np.zeros(x.shape[1] + 2), np.zeros(x.shape[1] + 2)
    for step in range(1, steps + 1):
        nodes = x @ field.weights
        forward, backward = messages(nodes, lengths, field.stay)
        pairs = known - alike((nodes + forward)[inner - 1], (nodes + backward)[inner], field.stay)
        slope = np.concatenate([
            x.T @ (weight * (y - chance(nodes + forward + backward))) / len(texts) - 1e-4 * field.weights,
            pairs @ weight[inner] / len(texts) - PRIOR * field.stay,
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights, field.stay = field.weights + change[:-2], field.stay + change[-2:]
    means = field.means(texts)
    slope, offset = 4.0, 0.0
    for _ in range(2000):  # logistic regression on one number
        error = labels - 1 / (1 + np.exp(-(slope * (means - 0.5) + offset)))
        slope, offset = slope + 2 * float((error * (means - 0.5)).mean()) * 4, offset + 2 * float(error.mean())
    field.scale = (slope, offset)
    return field


def train(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on a bounded sample of ``docs`` whose ``labels.quality`` is 0 or 1.

    The sample has up to SAMPLE documents of each label, of at most SAMPLE_BYTES, chosen by a
    hash of ``doc_id``. It is chosen from ids; then only its texts are fetched. Null texts
    and labels teach nothing. Without any, every text with visible characters scores 0.5.
    """
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).where(F.col("size") <= SAMPLE_BYTES)
    usable = sizes.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    usable = usable.select("doc_id", "quality", F.xxhash64("doc_id").alias("h"))
    good, bad = (usable.where(F.col("quality") == label).orderBy("h", "doc_id").limit(SAMPLE) for label in (1, 0))
    sample = written(good.unionByName(bad).select("doc_id", "quality").distinct(), "quality-sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").collect()
    rows.sort(key=lambda r: (r.text, r.quality))
    return fit([r.text.encode() for r in rows], np.array([r.quality for r in rows], np.float64))


def score_quality(docs: DataFrame, field: LineField, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` 1 from ``threshold`` on.

    Every line of the whole text counts. Null, empty and blank texts score 0; repeated rows
    score alike. Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        let_go()
        return pa.array(shared.value.scores(text.cast(pa.binary()).to_pylist()), pa.float64())

    scored = docs.withColumn("score", score(F.coalesce(F.col("text"), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
