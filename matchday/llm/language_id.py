"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each position of
the codewords tells, from hashed letter trigrams, which side a text is on. The language
whose codeword costs the least loss wins, so single wrong classifiers do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import let_go, small_batches

GRAMS = 1 << 16
#: ASCII letters in lower case, bytes of other letters as they are, all else one blank.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
BLOCK = 1 << 20


def trigrams(text: bytes) -> np.ndarray:
    """The hashed trigram at each byte of ``text``, which is set between blanks."""
    b = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    codes = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    return (codes * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def blocks(text: bytes) -> Iterator[bytes]:
    """A text in pieces that overlap by the two bytes a trigram needs."""
    for start in range(0, max(len(text), 1), BLOCK):
        yield text[max(start - 2, 0) : start + BLOCK]


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to seven languages get every split of the languages in two; more get random
    splits, 15 for each doubling of their number.
    """
    if languages <= 7:
        splits = np.arange(1, max(1 << max(languages - 1, 0), 1))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
    else:
        count = int(np.ceil(15 * np.log2(languages)))
        rng = np.random.default_rng(seed)
        bits = np.stack([rng.permutation(languages) < languages // 2 for _ in range(count)], axis=1)
    return np.where(bits, 1, -1).astype(np.int8)


class LanguageModel:
    """``weights[gram, bit]`` of the binary classifiers, and the languages' codewords."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True) if len(languages) else counts
        sides = [[shares[self.codes[:, bit] == side].mean(axis=0) for bit in range(self.codes.shape[1])] for side in (1, -1)]
        self.weights = (np.log(np.array(sides[0])) - np.log(np.array(sides[1]))).T.astype(np.float32).copy() if sides[0] else np.zeros((GRAMS, 0), np.float32)
        self.blank = trigrams(b"   ")[1]
        self.weights[self.blank] = 0
        self.seen = counts.any(axis=0)

    def predict(self, text: bytes) -> tuple[str, float, bool, bool]:
        """The nearest language, its score from 0 to 1, and whether a second one comes close.

        Last, whether the text is unfamiliar: the classifiers know less than a quarter of its
        trigrams, as with a script that no label has, and what they say of it is chance.
        """
        total, grams, letters, seen = np.zeros(self.weights.shape[1]), 0, 0, 0
        for block in blocks(text):
            codes = trigrams(block)
            total += self.weights[codes].sum(axis=0)
            grams += len(codes)
            own = codes[codes != self.blank]
            letters += len(own)
            seen += int(np.count_nonzero(self.seen[own]))
        unfamiliar = 4 * seen < letters
        if not self.languages:
            return "und", 0.0, True, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False, unfamiliar
        margins = total / np.sqrt(max(grams, 1))
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        order = np.argsort(losses, kind="stable")
        shares = np.exp(losses[order[0]] - losses)
        return self.languages[order[0]], float(1 / shares.sum()), bool(losses[order[1]] - losses[order[0]] < 1), unfamiliar


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)``; null texts and labels teach nothing.

    Tasks count the trigrams of each language; the sums are one number per language and
    hashed trigram, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            let_go()
            for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, np.zeros(GRAMS, np.int64))
                for block in blocks(text):
                    np.add.at(own, codes, 1) if len(codes := trigrams(block)) < 5000 else np.add(own, np.bincount(codes, minlength=GRAMS), out=own)
        for lang, own in counts.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(own[grams], pa.int64())], ["lang", "gram", "n"])

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    with small_batches(labelled.sparkSession):
        sums = usable.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    counts = np.zeros((len(languages), GRAMS))
    rows = np.searchsorted(np.array(languages, dtype=object), sums["lang"].to_numpy()) if languages else []
    counts[rows, sums["gram"].to_numpy()] = sums["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``ambiguous`` and ``unfamiliar`` from the whole text.

    Texts with letters get the nearest language that the model knows; ``unfamiliar`` marks those
    that resemble none, such as texts in another script. Texts that are null or have no
    letter get ``und`` and score 0, as do all texts if the model knows no language. Columns of
    ``docs`` with these names are replaced; repeated rows get equal results, an empty table none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["lang_pred", "score", "ambiguous", "unfamiliar"]

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean, unfamiliar boolean")
    def predict(text: pa.Array) -> pa.Array:
        let_go()
        found = [shared.value.predict(t) for t in text.cast(pa.binary()).to_pylist()]
        columns, types = list(zip(*found)) or [()] * 4, (pa.string(), pa.float64(), pa.bool_(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    text = F.coalesce(F.col("text"), F.lit(""))
    found, letters = F.col("_found"), text.rlike(r"\p{L}")
    without = {"lang_pred": F.lit("und"), "score": F.lit(0.0), "ambiguous": F.lit(True), "unfamiliar": F.lit(True)}
    return docs.withColumn("_found", predict(text)).select(
        *[c for c in docs.columns if c not in names], *[F.when(letters, found[n]).otherwise(without[n]).alias(n) for n in names]
    )
