"""SentencePiece encoding that keeps the source offsets, and decoding.

A text is first normalised: at each position the longest entry of the
model's compiled character map is replaced, white space is escaped, and for
every normalised byte the source byte it came from is recorded.  The
SentencePiece library then merges the normalised text into pieces, and the
recorded alignment projects each piece back to the bytes of the source text.
The ids equal those of the library's own ``encode``.

Defined results: a null text counts as an empty one and has no pieces; an
existing column named like the output column is replaced.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose pieces one Python worker remembers.
CACHED_WORDS = 200_000
#: Texts whose pieces are held as separate arrays at a time.
TEXTS_AT_ONCE = 250
ENCODED = "struct<ids:array<int>,begins:array<int>,ends:array<int>>"


def proto_fields(data: bytes):
    """(field number, value) of each field of a serialised protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7)
        if size is None:
            size = varint()
        yield key >> 3, data[at:at + size]
        at += size


def character_map(blob: bytes) -> dict[str, str]:
    """The entries of a compiled character map: a double-array trie whose
    leaves point at zero-terminated replacements."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
    texts = blob[4 + size:]

    def children(node: int) -> int:
        unit = units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    entries, todo = {}, [(0, b"")]
    while todo:
        node, key = todo.pop()
        base = children(node)
        if units[node] >> 8 & 1:
            start = units[base] & 0x7FFFFFFF
            entries[key.decode()] = texts[start:texts.index(0, start)].decode()
        for byte in range(1, 256):
            child = base ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                todo.append((child, key + bytes([byte])))
    return entries


class Normaliser:
    """Normalised text plus, for each of its bytes, the source byte offset."""

    def __init__(self, model: bytes, kept: set[str]):
        spec, trainer = {}, {}
        for field, value in proto_fields(model):
            if field == 3:
                spec.update(proto_fields(value))
            elif field == 2:
                trainer.update(proto_fields(value))
        self.map = character_map(spec.get(2, b"")) | {x: x for x in kept}
        self.prefix = bool(spec.get(3, 1))
        self.squeeze = bool(spec.get(4, 1))
        self.space = SPACE if spec.get(5, 1) else " "
        self.suffix = bool(trainer.get(24, 0))
        self.longest: dict[str, int] = {}
        for key in self.map:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.first = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if self.longest else None

    def replaced(self, text: str) -> list[tuple[str, str]]:
        """(source, replacement) runs; a run without replacement is itself."""
        runs, at = [], 0
        while found := self.first and self.first.search(text, at):
            start = found.start()
            for size in range(min(self.longest[found[0]], len(text) - start), 0, -1):
                if (new := self.map.get(text[start:start + size])) is not None:
                    break
            else:
                size, new = 1, found[0]
            runs += [(c, c) for c in text[at:start]]
            runs.append((text[start:start + size], new))
            at = start + size
        return runs + [(c, c) for c in text[at:]]

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        if not text:
            return "", np.zeros(1, np.int32)
        if not self.map and not self.squeeze:
            return self.escaped(text)
        out, source, at = [], [], 0
        after_space = self.squeeze
        for old, new in self.replaced(text):
            if after_space:
                new = new.lstrip(" ")
            if new:
                out.append(new)
                source += [at] * len(new.encode())
                after_space = self.squeeze and new.endswith(" ")
            at += len(old.encode())
        normal = "".join(out)
        if self.squeeze and normal.endswith(" "):
            normal = normal.rstrip(" ")
            at = source[len(normal.encode())]
            del source[len(normal.encode()):]
        if not normal and self.squeeze:
            return "", np.zeros(1, np.int32)
        return self.escaped(normal, np.array([*source, at], np.int32))

    def escaped(self, text: str, source: np.ndarray | None = None) -> tuple[str, np.ndarray]:
        """Escape spaces and add the space that marks the text's start or end."""
        raw = np.frombuffer(text.encode(), np.uint8)
        if source is None:
            source = np.arange(len(raw) + 1, dtype=np.int32)
        width = len(self.space.encode())
        times = np.ones(len(raw) + 1, np.int64)
        times[:-1][raw == 32] = width
        aligned, text = np.repeat(source, times), text.replace(" ", self.space)
        if self.prefix and self.suffix:
            return text + self.space, np.append(aligned, np.full(width, aligned[-1]))
        if self.prefix:
            return self.space + text, np.concatenate([np.full(width, aligned[0]), aligned])
        return text, aligned


class Codec:
    """Encoder and decoder of one model.

    No piece of common vocabularies reaches over the start of a word, so where
    normalisation only escapes single spaces, words are encoded alone and
    their ids remembered; the alignment is then the pieces' own lengths.
    """

    def __init__(self, model: bytes):
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Later fields override earlier ones: this processor takes text as it is.
        as_is = b"\x1a\x12\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model + as_is)
        fields = [dict(proto_fields(value)) for field, value in proto_fields(model) if field == 1]
        pieces = [(piece[1].decode(), piece.get(3, 1)) for piece in fields]
        self.normalise = Normaliser(model, {p.replace(SPACE, " ") for p, kind in pieces if kind == 4})
        self.sizes = np.array([1 if kind == 6 else len(piece.encode()) for piece, kind in pieces])
        self.plain_sizes = np.array([1 if kind == 6 else len(piece.replace(SPACE, " ").encode()) for piece, kind in pieces])
        self.unknown = self.decoder.unk_id()
        rules = self.normalise
        self.by_word = (not rules.map and not rules.squeeze and rules.prefix and not rules.suffix and rules.space == SPACE
                        and self.decoder.is_byte(self.decoder.piece_to_id("<0x00>"))
                        and not any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces))
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str] | None:
        """The words of a text whose spaces all stand alone."""
        if self.by_word and text and text[0] != " " and "  " not in text and SPACE not in text:
            return text.split(" ")
        return None

    def encode_one(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normal, source = self.normalise(text)
        ids = np.array(self.merger.encode(normal), np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([len(p.piece.encode()) for p in self.merger.encode(normal, return_type="proto").pieces])
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes], source[ends]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: ids of the pieces, and the source bytes where each begins and ends."""
        split = [self.words(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in set().union(*filter(None, split)) if w not in self.known]
        found = self.merger.encode([SPACE + w for w in new], num_threads=1)
        self.known.update((w, struct.pack(f"{len(ids)}i", *ids)) for w, ids in zip(new, found))
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self.encode_one(text))
                continue
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            sizes = self.plain_sizes[ids]
            ends = np.cumsum(sizes) - 1
            out.append((ids, np.maximum(ends - sizes, 0).astype(np.int32), ends.astype(np.int32)))
        return out


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def read_model(path: str) -> bytes:
    """The model file, half a megabyte; it travels to the executors with the
    function that uses it."""
    with open(path, "rb") as f:
        return f.read()


def encoded(text: Column | str, model: bytes) -> Column:
    """Struct of the pieces' ids and of their source spans in UTF-8 bytes."""
    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        use = codec(model)
        parts = []
        for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
            rows = use.encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])
            parts.append(pa.StructArray.from_arrays([lists([r[i] for r in rows]) for i in range(3)], ["ids", "begins", "ends"]))
        return pa.concat_arrays(parts)

    return encode(text)


def decoded(ids: Column | str, model: bytes) -> Column:
    """The text that the model's ids stand for; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        use = codec(model).decoder
        return pa.array([use.decode(r.values.to_numpy().tolist()) if r.is_valid and len(r) else "" for r in rows], pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", out: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``out`` of ids, begins and ends."""
    return docs.withColumn(out, encoded(F.col(text), model))
