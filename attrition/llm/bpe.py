"""Byte-level BPE encoding through a table of distinct words, and decoding.

Merges never cross the borders of words, so a text's ids are the ids of its
words put together.  ``encode_texts`` splits all texts into words and encodes
each distinct word once:

* the most frequent words (``FREQUENT`` at most) are encoded on the driver and
  broadcast; a text becomes a string of word numbers;
* every other word travels, with its position, to the partition that owns it,
  is encoded there once for all its positions, and its ids are joined back to
  the text by position.

Which words are broadcast depends on their counts and changes the speed only.
A word that many texts share is always among them, so no join key is hot.

Defined results: a null text counts as an empty one and has no ids.  Repeated
rows stay, each with its ids.  The other columns are kept; ``ids`` replaces a
column of that name.  Ids are packed as little-endian unsigned 32-bit integers,
the form in which training jobs map them into memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from attrition.llm.scratch import saved

#: Most words that are broadcast, and the longest of them.
FREQUENT, FREQUENT_LENGTH = 400_000, 48
#: Distinct words that one task counts before it passes its counts on.
COUNTED_AT_ONCE = 250_000
#: Bytes that name a text; equal names of 10^11 different texts are unlikely.
NAME = 10
#: Texts that are worked on at a time.
TEXTS_AT_ONCE = 500

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts only where the byte-level split pattern also cuts: after a run of ASCII
#: letters, around plain punctuation, and before white space.
WORD = re.compile(rf" ?[A-Za-z]++(?![^\x00-\x7f])|[.,;:!?]++(?=[ \nA-Za-z])|\n(?=[!-~])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")


class Vocabulary:
    """A byte-level BPE tokenizer file: its words, their ids and the bytes of every id."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        config = json.loads(definition)
        split = config["pre_tokenizer"] or {}
        if config["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level BPE without normalisation and prefix space is supported")
        added = config["added_tokens"]
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("added tokens must match plain text")
        self.added = re.compile("(" + "|".join(re.escape(t["content"]) for t in added) + ")") if added else None
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        #: How ids are stored on the way; two bytes hold those of most vocabularies.
        self.unit = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.unit).tobytes() for found in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def pieces(self) -> pa.Array:
        """The bytes of every id, in the order of the ids."""
        shown = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
        byte_of = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(shown)))}
        table = [b""] * self.library.get_vocab_size()
        for piece, i in self.library.get_vocab().items():
            table[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        return pa.array(table, pa.large_binary())


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def split_words(text: str | None, added: re.Pattern | None) -> list[str]:
    """Parts of the text whose ids, put together, are the text's ids.

    ``added`` finds the tokens that are cut out before the text is split.
    """
    if not text:
        return []
    if added is None or not added.search(text):
        return WORD.findall(text)
    parts = added.split(text)
    return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else WORD.findall(part))]


def _parts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _numbers(words: list[str]) -> dict[str, int]:
    """A code point per word, from 1 on; surrogates are none."""
    return {word: i if i < 0xD800 else i + 0x800 for i, word in enumerate(words, 1)}


def frequent_words(docs: DataFrame, text: str, definition: str, most: int) -> list[str]:
    """Up to ``most`` of the most frequent words, the most frequent first."""
    added = vocabulary(definition).added

    def counts(batches):
        found = Counter()

        def passed_on():
            # A word that occurs once here is no candidate on this task's account.
            often = [(w, n) for w, n in found.items() if n > 1 and len(w) <= FREQUENT_LENGTH]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"])

        for batch in _parts(batches):
            for value in batch.column(0).to_pylist():
                found.update(split_words(value, added))
            if len(found) > COUNTED_AT_ONCE:
                yield passed_on()
                found.clear()
        yield passed_on()

    counted = saved(docs.select(text).mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # Counts fall into a few hundred steps; take whole steps from the top while they fit.
    step = F.floor(F.log2("n") * 8)
    lowest, total = None, 0
    for row in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        lowest = row["step"]
    if lowest is None:
        return []
    rows = counted.where(step >= lowest).collect()
    return [row["word"] for row in sorted(rows, key=lambda row: (-row["n"], row["word"]))]


def encode_texts(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with ``ids`` in place of the text.

    ``definition`` is the content of the tokenizer's JSON file.
    """
    spark = docs.sparkSession
    docs = docs.drop("ids") if text != "ids" else docs
    known = frequent_words(docs, text, definition, frequent)
    tokenizer = vocabulary(definition)
    ids, unit, added = tokenizer.encode(known), tokenizer.unit, tokenizer.added
    # Number 0 has no ids of its own: it marks the places of all other words.
    sizes = np.array([0] + [len(x) // unit.itemsize for x in ids], np.int64)
    numbers = spark.sparkContext.broadcast(_numbers(known))
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(ids), unit), sizes, np.cumsum(sizes) - sizes))

    def key(row_id, value: str | None) -> bytes:
        """Names the row by its content, so that a repeated task names it alike."""
        return hashlib.blake2b(f"{row_id}\0{value}".encode(), digest_size=NAME).digest()

    def rare_words(batches):
        number = numbers.value
        for batch in _parts(batches):
            places, words = [], []
            for row_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rare = [word for word in split_words(value, added) if word not in number]
                if rare:
                    name = key(row_id, value)
                    places += [name + place.to_bytes(4, "big") for place in range(len(rare))]
                    words += rare
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.binary()), pa.array(words, pa.string())], ["place", "word"])

    def encode_words(batches):
        encode = vocabulary(definition).encode
        last, last_ids = None, None
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            distinct = words.dictionary.to_pylist()
            # Words arrive sorted, so only the first can have been met before.
            again = bool(distinct) and distinct[0] == last
            found = ([last_ids] if again else []) + encode(distinct[again:])
            if distinct:
                last, last_ids = distinct[-1], found[-1]
            ids = pa.array(found, pa.binary()).take(words.indices)
            place = batch.column("place")
            yield pa.RecordBatch.from_arrays([pc.binary_slice(place, 0, NAME), pc.binary_join_element_wise(pc.binary_slice(place, NAME, NAME + 4), ids, b"")], ["row", "placed"])

    kept = [c for c in docs.columns if c != text]
    fields = [docs.schema[c] for c in kept]
    numbered_schema = StructType([*fields]).add("_row", BinaryType()).add("_words", StringType())

    def number_words(batches):
        number = numbers.value.get
        for batch in _parts(batches):
            names, words = [], []
            for row_id, value in zip(batch.column(doc_id).to_pylist(), batch.column(text).to_pylist()):
                names.append(key(row_id, value))
                words.append(array("I", [number(word, 0) for word in split_words(value, added)]).tobytes().decode("utf-32-le"))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(names, pa.binary()), pa.array(words, pa.string())], [*kept, "_row", "_words"])

    def put_together(batches):
        flat, sizes, starts = table.value
        for batch in _parts(batches):
            texts = batch.column("_words").to_pylist()
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
            codes -= 0x800 * (codes >= 0xE000)
            size, start = sizes[codes], starts[codes]
            rare = [x[4:] for found in batch.column("_placed").to_pylist() if found for x in found]
            places = np.flatnonzero(codes == 0)
            rare_sizes = np.array([len(x) // unit.itemsize for x in rare], np.int64)
            size[places], start[places] = rare_sizes, len(flat) + np.cumsum(rare_sizes) - rare_sizes
            source = np.concatenate([flat, np.frombuffer(b"".join(rare), unit)])
            ends = np.cumsum(size)
            ids = source[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)].astype("<u4")
            borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])]
            packed = pa.array([ids[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [packed], [*kept, "ids"])

    rare = (docs.select(doc_id, text).mapInArrow(rare_words, "place binary, word string")
            .repartition("word").sortWithinPartitions("word").mapInArrow(encode_words, "row binary, placed binary")
            # Collected only after the exchange: single ids take less room there than lists.
            .repartition("row").groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_set("placed")).alias("_placed")))
    numbered = docs.mapInArrow(number_words, numbered_schema)
    joined = numbered.join(rare, "_row", "left")
    return joined.select(*kept, "_words", "_placed").mapInArrow(put_together, StructType([*fields]).add("ids", BinaryType()))


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of its packed ids; a column named ``text`` is replaced.

    Every id is joined to its piece; the table of pieces is as large as the
    vocabulary and goes to all tasks.  Bytes that are no UTF-8 become U+FFFD.
    A null list of ids gives an empty text.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary(definition).pieces())
    kept = [c for c in encoded.columns if c != text]

    def join_pieces(batches):
        for batch in _parts(batches):
            packed = [x or b"" for x in batch.column(ids).to_pylist()]
            found = pieces.value.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            ends = np.cumsum([0] + [len(x) // 4 for x in packed])
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), found), pa.scalar(b"", pa.large_binary()))
            decoded = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [decoded], [*kept, text])

    return encoded.mapInArrow(join_pieces, StructType([encoded.schema[c] for c in kept]).add(text, StringType()))
