"""Documents that contain passages of a benchmark, exact or edited.

1. Every benchmark passage is cut into word n-grams.  Its seeds are the rare
   ones: those that few passages share, and always the rarer half.
2. The documents' n-grams are joined with the seeds.  A bit filter of fixed size
   keeps n-grams of no passage out of the join.
3. Where a seed is found, the passage is aligned with the words around it
   (Smith-Waterman); the share of the passage that aligns is the score.

Rarity is counted among the passages, not the documents, so a passage that was
copied into thousands of documents keeps its seeds.  A common phrase leads to few
alignments however large the benchmark is.

Defined results: null or empty texts and items match nothing; tokens without
letters or digits count neither in items nor in documents; items with fewer words
than an n-gram match documents that consist of them; repeated item ids are
separate passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from attrition.llm.scratch import saved
from attrition.operators.joins import BROADCAST_MAX_ROWS, join_lookup

N = 3
#: An n-gram in at most this many passages is a seed of all of them.
SHARED = 10
#: The filter has 2 ** FILTER_BITS bits.
FILTER_BITS = 26
#: Tokens of the documents that one Python worker remembers.
KNOWN_TOKENS = 500_000
#: Parts that the rows of one frequent n-gram or text are dealt to.
PARTS = 16
#: Passages with more words than this together don't travel to every task.
BROADCAST_WORDS = 2_000_000
#: Items of up to ``SHORT`` words must align in full; from ``LONG`` words on the
#: score asked for is enough, and in between the share needed falls evenly.
SHORT, LONG = 8, 15
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
MATCHES = "array<struct<passage:bigint,score:double,first_word:int,last_word:int>>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def bare(token: str) -> str:
    """A word without its case and the punctuation around it."""
    low = token.lower()
    start, end = 0, len(low)
    while start < end and not low[start].isalnum():
        start += 1
    while end > start and not low[end - 1].isalnum():
        end -= 1
    return low[start:end]


class Numbers(dict):
    """Token -> hash of its bare word, 0 for tokens without one."""

    def __missing__(self, token: str) -> int:
        if len(self) >= KNOWN_TOKENS:
            self.clear()
        word = bare(token)
        number = self[token] = (xxhash.xxh64_intdigest(word) >> 1 or 1) if word else 0
        return number


NUMBERS = Numbers()


def read(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's words as numbers, and their places among its tokens."""
    numbers = np.fromiter(map(NUMBERS.__getitem__, (text or "").split()), np.int64)
    places = np.flatnonzero(numbers)
    return numbers[places], places


def grams(words: np.ndarray) -> np.ndarray:
    """One number per n-gram; fewer words make up one n-gram together."""
    size = min(N, len(words))
    if not size:
        return words
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        keys = (keys ^ keys >> np.uint64(31)) * MIX + words[i:len(keys) + i].view(np.uint64)
    return ((keys ^ keys >> np.uint64(31)) * MIX).view(np.int64)


def passage_numbers(text: Column) -> Column:
    """The words and n-grams of a text."""
    @F.arrow_udf("struct<words:array<bigint>,grams:array<bigint>>")
    def numbers(texts: pa.Array) -> pa.Array:
        words, kind = [read(value)[0] for value in texts.to_pylist()], pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(words, kind), pa.array([grams(w) for w in words], kind)], ["words", "grams"])

    return numbers(text)


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of the item's length, and
    the first and last word it covers."""
    places = np.arange(len(words))
    score, start = np.zeros(len(words) + 1), np.arange(len(words) + 1)
    best = (0.0, 0, 0)
    for word in item:
        step = np.where(words == word, MATCH, MISMATCH)
        down, across = score[1:] + GAP, score[:-1] + step
        new = np.maximum(across, down)
        begin = np.where(across >= down, np.where(score[:-1] > 0, start[:-1], places), start[1:])
        new, begin = np.maximum(new, 0), np.where(new > 0, begin, places)
        # A run of gaps to the right costs the same per word, so the best origin is a running maximum.
        level = new - GAP * places
        top = np.maximum.accumulate(level)
        origin = np.maximum.accumulate(np.where(level == top, places, 0))
        score[1:], start[1:] = top + GAP * places, begin[origin]
        at = int(score[1:].argmax())
        if score[at + 1] > best[0]:
            best = (float(score[at + 1]), int(start[at + 1]), at)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def needed(size: int, min_score: float) -> float:
    """The share of an item of ``size`` words that must align: a few words in a
    row are common wording, and would make up much of a short item."""
    return 1 - (1 - min_score) * min(max(size - SHORT, 0) / (LONG - SHORT), 1)


def passages_of(benchmark: DataFrame, item_text: str, *columns: Column) -> DataFrame:
    """(passage, words, grams) and ``columns`` for every item with a word; equal
    wordings are one passage."""
    items = benchmark.select(*columns, passage_numbers(F.col(item_text)).alias("n")).where("size(n.words) > 0")
    return saved(items.select(F.xxhash64("n.words").alias("passage"), "n.*", *[c for c in items.columns if c != "n"]), "passages")


def seeds_of(passages: DataFrame, shared: int | None) -> DataFrame:
    """(gram, passage, place, size): the n-grams by which passages are sought;
    all of them if ``shared`` is None."""
    places = passages.select("passage", F.size("words").alias("size"), F.size("grams").alias("n"), F.posexplode("grams").alias("place", "gram"))
    if shared is not None:
        holders = places.groupBy("gram").agg(F.countDistinct("passage").alias("holders"))
        rank = F.row_number().over(Window.partitionBy("passage").orderBy("holders", "place"))
        places = places.join(holders, "gram").withColumn("rank", rank).where((F.col("holders") <= shared) | (F.col("rank") * 2 <= F.col("n") + 1))
    return saved(places.select("gram", "passage", "place", "size"), "seeds")


def filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit for every value that the first FILTER_BITS bits of a seed have."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def possible_seeds(text: Column, bits: np.ndarray) -> Column:
    """(gram, at) of the text's n-grams that pass the filter."""
    @F.arrow_udf("array<struct<gram:bigint,at:int>>")
    def found(texts: pa.Array) -> pa.Array:
        keys, places, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for value in texts.to_pylist():
            own = grams(read(value)[0])
            bit = own.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
            keys.append(own[at])
            places.append(at)
            ends.append(ends[-1] + len(at))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(places), pa.int32())], ["gram", "at"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return found(text)


def text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def small_passages(passages: DataFrame) -> dict[int, np.ndarray]:
    """Passage -> words, or nothing if they are too many."""
    if (passages.agg(F.sum(F.size("words"))).first()[0] or 0) > BROADCAST_WORDS:
        return {}
    found = passages.select("passage", "words").toArrow()
    return {key.as_py(): words.values.to_numpy() for key, words in zip(found["passage"], found["words"])}


def tries_of(docs: DataFrame, text: str, passages: DataFrame, shared: int | None, with_words: bool) -> DataFrame:
    """(key, tries): for texts that hold a seed, the passages to align and where
    they would begin."""
    seeds = seeds_of(passages, shared)
    hits = docs.select(text_key(text).alias("key"), F.explode(possible_seeds(F.col(text), filter_of(seeds))).alias("hit")).select("key", "hit.*")
    if seeds.count() <= BROADCAST_MAX_ROWS:
        hits = hits.join(F.broadcast(seeds), "gram")
    else:  # one n-gram may be in a third of all documents
        parts = seeds.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        hits = hits.withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")).join(parts.hint("merge"), ["gram", "part"])
    # One window covers all copies that begin in the same stretch of the text, or just before the text.
    stretch = F.greatest(F.floor(F.col("size") / 2), F.lit(1))
    begin = (F.floor((F.col("at") - F.col("place")) / stretch) * stretch).cast("int")
    places = hits.select("key", "passage", begin.alias("begin")).distinct().groupBy("key", "passage").agg(F.collect_list("begin").alias("begins"))
    words = F.lit(None).cast("array<bigint>").alias("words")
    if with_words:
        places, words = places.join(passages.select("passage", "words").dropDuplicates(["passage"]), "passage"), F.col("words")
    return saved(places.groupBy("key").agg(F.collect_list(F.struct("passage", words, "begins")).alias("tries")), "tries")


def with_matches(docs: DataFrame, text: str, passages: DataFrame, min_score: float, shared: int | None, how: str) -> DataFrame:
    """``docs`` as the column ``doc``, with the ``matches`` of each; with an inner
    join, only those that hold a seed."""
    known = small_passages(passages)
    tries = tries_of(docs, text, passages, shared, not known)
    # Copies of one text may be a third of all documents; other columns tell them apart.
    others = [f"doc.`{c}`" for c, kind in docs.dtypes if c != text and "map<" not in kind] or ["key"]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), text_key(text).alias("key")).withColumn("part", F.pmod(F.xxhash64(*others), F.lit(PARTS)).cast("int"))
    parts = tries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    # The tries grow with the documents, so they are never broadcast.
    rows = rows.join(parts.hint("merge"), ["key", "part"], how)
    return rows.select("doc", aligned(text, known, min_score).alias("matches"))


def matches(text: str, tries: list[dict], known: dict[int, np.ndarray], min_score: float) -> list[dict]:
    """The best alignment of every passage that aligns well enough."""
    words, places = read(text)
    found = []
    for each in tries:
        passage = known[each["passage"]] if known else np.array(each["words"], np.int64)
        size, best = len(passage), (0.0, 0, 0)
        least = needed(size, min_score)
        for begin in sorted(each["begins"]):
            low, high = max(0, begin - size // 2), begin + size // 2 + size + size // 2 + 1
            if np.isin(passage, words[low:high]).sum() < least * size:
                continue
            share, first, last = alignment(passage, words[low:high])
            if share >= least and share > best[0]:
                best = (share, int(places[low + first]), int(places[low + last]))
        if best[0]:
            found.append({"passage": each["passage"], "score": best[0], "first_word": best[1], "last_word": best[2]})
    return found


def aligned(text: str, known: dict[int, np.ndarray], min_score: float) -> Column:
    """The matches of ``doc`` among its ``tries``."""
    kind = pa.list_(pa.struct([("passage", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))

    @F.arrow_udf(MATCHES)
    def align(texts: pa.Array, tries: pa.Array) -> pa.Array:
        return pa.array([matches(t.as_py(), x.as_py(), known, min_score) if x.is_valid else [] for t, x in zip(texts, tries)], kind)

    return align(F.when(F.col("tries").isNotNull(), F.col(f"doc.`{text}`")), F.col("tries"))


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", min_score: float = 0.5, shared: int | None = SHARED) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for every document and
    benchmark item of which at least ``min_score`` aligns with it, or more if
    the item is short.  ``shared=None`` seeks by every n-gram."""
    passages = passages_of(benchmark, item_text, F.col(item_id).alias("item_id"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = with_matches(docs, "text", passages, min_score, shared, "inner").select("doc.doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
    return join_lookup(found, passages.select("passage", "item_id"), "passage").select("doc_id", "item_id", "score", "first_word", "last_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage.  Every row is
    judged by its own text, so missing and repeated ids do not matter."""
    return with_matches(docs, text, passages_of(benchmark, item_text), min_score, SHARED, "left").where(F.size("matches") == 0).select("doc.*")
