"""Token counts under a unigram vocabulary, without making the tokens.

The best segmentation of a text is the path of vocabulary entries with the
highest total score.  An Aho-Corasick automaton lists every entry that ends at
a position, and the path carries only its score and its number of tokens.
Among equal scores the entry that starts first wins, as in the tokenizers that
use such vocabularies; a character in no entry costs ten less than the lowest
score and counts once per UTF-8 byte where the vocabulary has byte tokens.

Defined results: null and empty texts have no tokens.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.llm.pieces import SPACE, Normaliser, proto_fields

UNKNOWN_PENALTY = 10.0
#: Words whose counts one Python worker remembers.
CACHED_WORDS = 1_000_000
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class Counter(dict):
    """Word -> number of tokens.  Words are counted alone where no entry
    reaches over the start of a word."""

    def __init__(self, model: bytes):
        super().__init__()
        pieces = [dict(proto_fields(value)) for field, value in proto_fields(model) if field == 1]
        entries = {p[1].decode(): struct.unpack("<f", p.get(2, b"\0\0\0\0"))[0] for p in pieces if p.get(3, 1) in (NORMAL, USER_DEFINED)}
        kept = {p[1].decode().replace(SPACE, " ") for p in pieces if p.get(3, 1) == USER_DEFINED}
        self.bytes = any(p.get(3, 1) == BYTE for p in pieces)
        self.unknown = min(entries.values()) - UNKNOWN_PENALTY
        self.normalise = Normaliser(model, kept)
        self.alone = not any(SPACE in piece.lstrip(SPACE) for piece in entries)
        self.automaton = ahocorasick.Automaton()
        for piece, score in entries.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def tokens(self, text: str) -> int:
        """Tokens on the best path through a normalised text."""
        size = len(text)
        score, tokens = [None] * (size + 1), [0] * (size + 1)
        score[0] = 0.0
        lone = bytearray(size)
        done = 0

        def close(end: int) -> None:
            # No more entries end up to here: unknown characters fill the rest.
            nonlocal done
            while done < end:
                if not lone[done]:
                    total = score[done] + self.unknown
                    if score[done + 1] is None or total > score[done + 1]:
                        score[done + 1] = total
                        tokens[done + 1] = tokens[done] + (len(text[done].encode()) if self.bytes else 1)
                done += 1

        for last, (length, gain) in self.automaton.iter(text):
            close(last)
            start = last + 1 - length
            lone[last] |= length == 1
            total = score[start] + gain
            if score[last + 1] is None or total > score[last + 1]:
                score[last + 1], tokens[last + 1] = total, tokens[start] + 1
        close(size)
        return tokens[size]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.tokens(SPACE + word)
        return found

    def count(self, text: str) -> int:
        rules = self.normalise
        if (self.alone and text and text[0] != " " and "  " not in text and SPACE not in text and not rules.map
                and not rules.squeeze and rules.prefix and not rules.suffix and rules.space == SPACE):
            return sum(map(self.__getitem__, text.split(" ")))
        return self.tokens(rules(text)[0])


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    return Counter(model)


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of each text under the vocabulary and scores of a
    SentencePiece model file."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        use = counter(model)
        return pa.array([use.count(t or "") for t in texts.to_pylist()], pa.int64())

    return counted(text)
