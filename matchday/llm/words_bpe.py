"""Byte-pair encoding of single words, several times faster than whole library calls."""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Callable
from typing import Any

#: How byte-level tokenizers write bytes as characters: printable ones as themselves, the
#: others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = [b for b in range(256) if b not in PRINTABLE]
#: ASCII symbols that often end a word; split patterns part them from its letters.
MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{|}~"
AS_TEXT = {b: chr(b) if b in PRINTABLE else chr(256 + OTHERS.index(b)) for b in range(256)}


def packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordCache(dict):
    """Makes what it lacks, and keeps the values of recently used words.

    At ``size`` words it starts anew and takes over what is asked for again, so it holds
    at most twice that many. Words over 64 characters are not kept.
    """

    def __init__(self, make: Callable[[str], Any], size: int = 300_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, word: str) -> Any:
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


class WordBpe:
    """Token ids of words, with a space before them if ``space`` is given.

    A word is a text that the tokenizer encodes alike wherever it stands. The steps of the
    library's own tokenizer do the work; only words of letters, which no split pattern
    cuts, go straight to its merges, and a cache keeps them.
    """

    def __init__(self, tokenizer_json: str, space: str = ""):
        from tokenizers import Tokenizer

        self.tokenizer, self.space = Tokenizer.from_str(tokenizer_json), space
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else None
        self.split, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.before = AS_TEXT[32] if space else ""
        self.words = WordCache(self.letters)
        self.marks = WordCache(lambda marks: packed([t.id for t in self.merge(marks)]) if marks else b"", 10_000)
        self.others = WordCache(self._pieces, 50_000)

    def ids(self, word: str) -> bytes:
        """Little-endian 32-bit ids; as bytes they cost the garbage collector nothing."""
        letters = word.rstrip(MARKS)
        marks = word[len(letters) :]
        known = self.words.get(letters)
        if known:
            return known + self.marks[marks] if marks else known
        if self.normalize:
            # up to U+00FF the normaliser does no more than lower-casing
            letters = letters.lower() if letters.isascii() or max(letters) <= "\xff" else self.normalize(letters)
        if letters.isalpha():
            return self.words[letters] + self.marks[marks]
        return self.others[word]

    def _pieces(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            return packed(self.tokenizer.encode(self.space + word, add_special_tokens=False).ids)
        word = self.normalize(word) if self.normalize else word
        return packed([t.id for piece, _ in self.split(self.space + word) for t in self.merge(piece)])

    def letters(self, word: str) -> bytes:
        """The ids of a normalised word of letters only, without a look into the caches."""
        plain = word if word.isascii() else word.encode().decode("latin-1").translate(AS_TEXT)
        return packed([t.id for t in self.merge(self.before + plain)])
