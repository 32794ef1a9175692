"""Log-probability of documents under a Katz back-off bigram model.

A word pair seen in training has its Good-Turing discounted share of the first
word's count; the mass this frees goes to all other words in proportion to
their own probability, scaled so that every context adds up to one exactly:

    P(w | v) = discount(c(v w)) * c(v w) / (c(v) + 1)   if the pair was seen
             = backoff(v) * P(w)                        otherwise
    P(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))

All words and all their pairs count.  Words are counted first.  Then every text
deals its pairs into buckets, by the first word, and each bucket counts its pairs
and adds up what they give to their texts, so that pairs are shuffled only once.
A pair of the training texts was seen by definition, so only other texts need the
back-off of a context.

The counts of the most frequent words, of bounded number, travel to the tasks.
Such a word goes by its place among them, any other by its hash, which is negative.

Defined results: a null or empty text is one end token; without training
documents every count is zero; rows are scored one by one, so repeated ids stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.scratch import saved

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words whose counts travel to the tasks, at most.
FREQUENT = 500_000
#: Bytes of text whose pairs make up a bucket, about.
BUCKET_BYTES = 12_000_000
#: Counts up to this are discounted.
DISCOUNTED = 5
ADDED = 0.1
CACHED_WORDS = 500_000
#: Texts read in one step, under 2 ** 15.
TEXTS_AT_ONCE = 1_000
FEW = [f"n{r}" for r in range(1, DISCOUNTED + 1)]


class Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = (xxhash.xxh64_intdigest(word) >> 1) - (1 << 63)
        return found


#: No word is empty or holds a space.
HASHES = Hashes()
END, START = HASHES[b""], HASHES[b" "]


class Numbers(dict):
    """Word -> place of its hash among sorted hashes, or the hash itself."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.hashes = hashes

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        number = HASHES[word]
        at = int(self.hashes.searchsorted(number))
        if at < len(self.hashes) and self.hashes[at] == number:
            number = at
        self[word] = number
        return number


def split(text: str | None) -> list[bytes]:
    """A text's words and the end."""
    return [*(text or "").encode().translate(LOWER).split(), b""]


def numbered(texts: list[str | None], numbers: dict[bytes, int]) -> np.ndarray:
    """The numbers of all texts' tokens, one text after the other."""
    return np.fromiter(map(numbers.__getitem__, chain.from_iterable(map(split, texts))), np.int64)


def lookup(keys: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of each sought number in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(sought), -1)
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[at] == sought, at, -1)


def contexts_of(numbers: np.ndarray, start: int, end: int) -> np.ndarray:
    """The number of the word before each word; a text starts where another ended."""
    before = np.roll(numbers, 1)
    before[before == end] = start
    return before


def counted(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word, by its hash, occurs in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                found = np.unique(numbered(texts[i:i + TEXTS_AT_ONCE], HASHES), return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["key", "n"])

    return saved(docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")


def frequent(table: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, sorted, and counts of the most frequent entries, at most ``size``
    of them and all above a count."""
    least, total = 1 << 62, 0
    for row in table.groupBy("n").agg(F.count(F.lit(1)).alias("entries")).orderBy(F.desc("n")).toLocalIterator():
        total += row["entries"]
        if total > size:
            break
        least = row["n"]
    found = table.where(F.col("n") >= least).select("key", "n").toArrow()
    order = np.argsort(found["key"].to_numpy())
    return found["key"].to_numpy()[order], found["n"].to_numpy()[order]


def discounts(having: list[int]) -> list[float]:
    """Good-Turing discount of the counts 1 to ``DISCOUNTED``, from the number of
    pairs with each count up to one more; 1 where these allow none."""
    out = [1.0] * DISCOUNTED
    if having[0]:
        common = (DISCOUNTED + 1) * having[DISCOUNTED] / having[0]
        for r in range(1, DISCOUNTED + 1):
            if having[r - 1] and common < 1:
                share = ((r + 1) * having[r] / (r * having[r - 1]) - common) / (1 - common)
                out[r - 1] = share if 0 < share < 1 else 1.0
    return out


class Words:
    """What every task knows: the frequent words with their counts."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ends: int, tokens: int, norm: float, buckets: int):
        members = np.unique(np.concatenate([hashes, [START, END]]).astype(np.int64))
        self.size, self.buckets = len(members), buckets
        self.start, self.end = lookup(members, np.array([START, END])).tolist()
        # The last is for all words that are not frequent.
        self.counts = np.append(np.append(counts, 0)[lookup(hashes, members)], 0).astype(np.int64)
        self.counts[[self.start, self.end]] = ends
        self.own = (self.counts + ADDED) / norm
        #: Contexts with too many pairs for one bucket.
        self.spread = self.counts * 4 * buckets > tokens
        self.numbers = Numbers(members)

    def deal(self, texts: list[str | None], learnt: np.ndarray) -> tuple[list[np.ndarray], list[dict]]:
        """Size, known words and score by single words of each text, and the
        texts' pairs by bucket."""
        numbers, size = numbered(texts, self.numbers), self.size
        sizes = np.diff(np.flatnonzero(numbers == self.end), prepend=-1)
        text, at = np.repeat(np.arange(len(texts)), sizes), np.where(numbers < 0, size, numbers)
        totals = [sizes, np.bincount(text, self.counts[at] > 0, len(texts)).astype(np.int64), np.bincount(text, np.log10(self.own)[at], len(texts))]

        rare, place = np.unique(numbers[numbers < 0], return_inverse=True)
        at[numbers < 0] += place
        kinds = size + len(rare)
        found, times = np.unique((contexts_of(at, self.start, self.end) * kinds + at) * len(texts) + text, return_counts=True)
        pair, text = np.divmod(found, len(texts))
        before, word = np.divmod(pair, kinds)
        names = np.concatenate([np.arange(size), rare])
        dealt_by = names[before] + np.where(self.spread[np.minimum(before, size)], (names[word] << 20) + 1, 0)
        bucket = ((dealt_by.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        dealt = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            both = np.concatenate([before[part], word[part]])
            used, place = np.unique(both[both >= size], return_inverse=True)
            both[both >= size] = size + place
            first, second = np.split(both.astype(np.uint32), 2)
            # Sorted by the first word, whose steps are mostly zero and so compress well.
            dealt.append(dict(bucket=int(bucket[part[0]]), before=np.diff(first, prepend=np.uint32(0)).tobytes(), word=second.tobytes(),
                              text=(2 * text[part] + learnt[text[part]]).astype(np.uint16).tobytes(),
                              times=times[part].astype(np.uint32).tobytes(), rare=names[used].tobytes()))
        return totals, dealt

    def tally(self, bucket: pa.Table) -> list[dict]:
        """What a bucket's pairs give, as columns of ``TALLIES``, by kind:

        text: what a text's pairs add to its score before discounts, and how many have each low count;
        unseen: a text's pairs that training lacks, by their first word;
        rare: a text's words that are not frequent, n1 if their pair is unseen;
        context: pairs after a word, the frequent second words' probabilities and how many have each low count;
        after: the other second words after it;
        pairs: how many pairs have each low count, and the next one.
        """
        size = self.size
        parts = {c: [np.frombuffer(x, kind) for x in bucket[c].to_pylist()] for c, kind in
                 dict(before=np.uint32, word=np.uint32, text=np.uint16, times=np.uint32, rare=np.int64).items()}
        rare, place = np.unique(np.concatenate(parts["rare"]), return_inverse=True)
        places = np.split(place + size, np.cumsum([len(x) for x in parts["rare"]])[:-1])

        def renumbered(codes: np.ndarray, own_places: np.ndarray) -> np.ndarray:
            codes = codes.astype(np.int64)
            codes[codes >= size] = own_places[codes[codes >= size] - size]
            return codes

        kinds = size + len(rare)
        key = np.concatenate([renumbered(np.cumsum(b, dtype=np.uint32), p) * kinds + renumbered(w, p)
                              for b, w, p in zip(parts["before"], parts["word"], places)])
        order = np.argsort(key)
        key = key[order]
        code = np.concatenate(parts["text"])[order]
        row = np.repeat(bucket["row"].to_numpy(), [len(x) for x in parts["text"]])[order] + (code >> 1)
        times = np.concatenate(parts["times"])[order].astype(np.int64)

        is_new = np.diff(key, prepend=-1) > 0
        new, pair = np.flatnonzero(is_new), np.cumsum(is_new) - 1
        before, word = np.divmod(key[new], kinds)
        n = np.add.reduceat(times * (code & 1), new)
        is_new = np.diff(before, prepend=-1) > 0
        first, context = np.flatnonzero(is_new), np.cumsum(is_new) - 1
        in_context = np.add.reduceat(n, first)
        seen, few, known = n > 0, np.minimum(n, DISCOUNTED + 1), np.minimum(word, size)
        all_after = np.where(before < size, self.counts[np.minimum(before, size)], in_context[context])
        gain = np.where(seen, np.log10(np.maximum(n, 1)) - np.log10(all_after + 1), np.log10(self.own)[known])

        def by_count(groups: np.ndarray, counts: np.ndarray, weights: np.ndarray | None, size: int) -> dict:
            width = DISCOUNTED + 2
            table = np.bincount(groups * width + counts, weights, size * width).reshape(size, width).astype(np.int64)
            return {c: table[:, r] for r, c in enumerate(FEW, 1)}

        names = np.concatenate([np.arange(size), rare])
        rows, text = np.unique(row, return_inverse=True)
        unseen, is_rare = ~seen[pair], (word >= size)[pair]
        needed = (in_context > 0) & ((np.minimum.reduceat(n, first) == 0) | self.spread[np.minimum(before[first], size)])
        after = seen & (word >= size) & needed[context]
        own = np.add.reduceat(np.where(seen & (word < size), self.own[known], 0.0), first)
        return [
            dict(kind="text", key=rows, gain=np.bincount(text, gain[pair] * times, len(rows)), **by_count(text, few[pair], times, len(rows))),
            dict(kind="unseen", key=row[unseen], word=names[before[pair[unseen]]], n=times[unseen]),
            dict(kind="rare", key=row[is_rare], word=names[word[pair[is_rare]]], n=times[is_rare], n1=unseen[is_rare].astype(np.int64)),
            dict(kind="context", key=names[before[first[needed]]], n=in_context[needed], gain=own[needed],
                 **{c: x[needed] for c, x in by_count(context, few, None, len(first)).items()}),
            dict(kind="after", key=names[before[after]], word=names[word[after]]),
            dict(kind="pairs", key=np.zeros(1, np.int64), n=np.array([(n == DISCOUNTED + 1).sum()]), **by_count(np.zeros(len(n), np.int64), few, None, 1))]


#: Columns of the buckets' results.
TALLIES = {"kind": pa.string(), "key": pa.int64(), "word": pa.int64(), "n": pa.int64(), "gain": pa.float64(), **{c: pa.int64() for c in FEW}}


def log_probability(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with n_tokens, n_known, train_tokens, base_score
    (single words) and score; the model learns where ``training`` holds."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    word_counts = counted(source.where("training"))
    totals = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v"),
                             F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0)).alias("ends")).first()
    all_tokens, norm = totals["n"], totals["n"] + ADDED * (totals["v"] + 1)
    size = source.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 6)).first()[0] or 0
    words = Words(*frequent(word_counts, FREQUENT), totals["ends"], all_tokens, norm, max(1, math.ceil(size / BUCKET_BYTES)))

    about = {"doc_id": source.schema["doc_id"].dataType.simpleString(), "n_tokens": "bigint", "n_known": "bigint", "base_score": "double"}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                found, dealt = words.deal(batch.column("text").to_pylist(), batch.column("training").to_numpy(zero_copy_only=False))
                about_texts = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, found)], list(about))
                # One of the batch's rows tells about its texts.
                lists = pa.ListArray.from_arrays(pa.array([0] + [batch.num_rows] * len(dealt), pa.int32()), about_texts)
                columns = {c: pa.array([d[c] for d in dealt], pa.int32() if c == "bucket" else pa.binary()) for c in dealt[0]}
                yield pa.RecordBatch.from_pydict({**columns, "row": pa.array([batch.column("row")[0].as_py()] * len(dealt), pa.int64()), "texts": lists})

    def tally(bucket: pa.Table) -> pa.Table:
        out = []
        for found in words.tally(bucket):
            rows = len(found["key"])
            out.append(pa.table({c: pa.array([found[c]] * rows if c == "kind" else found[c], kind) if c in found else pa.nulls(rows, kind)
                                 for c, kind in TALLIES.items()}))
        lists = bucket["texts"].combine_chunks()
        texts, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
        rows = np.concatenate([np.arange(r, r + n) for r, n in zip(bucket["row"].to_pylist(), sizes.tolist())])
        out.append(pa.table({"kind": pa.array(["text"] * len(rows), pa.string()), "key": pa.array(rows, pa.int64()),
                             **{texts.type[i].name: texts.field(i) for i in range(texts.type.num_fields)}}))
        return pa.concat_tables(out, promote_options="default").select([*TALLIES, *about])

    def listed(columns: dict[str, str], between: str = " ") -> str:
        return ", ".join(f"{c}{between}{kind}" for c, kind in columns.items())

    binaries = listed(dict.fromkeys(("before", "word", "text", "times", "rare"), "binary"))
    dealt = (source.withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(deal, f"bucket int, {binaries}, row bigint, texts array<struct<{listed(about, ':')}>>"))
    columns = {"kind": "string", "key": "bigint", "word": "bigint", "n": "bigint", "gain": "double", **dict.fromkeys(FEW, "bigint"), **about}
    found = saved(dealt.groupBy("bucket").applyInArrow(tally, listed(columns)), "tallies")

    having = found.where("kind = 'pairs'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (*FEW, "n")]).first()
    discount = discounts(list(having))
    of_kind = lambda kind, *columns: found.where(F.col("kind") == kind).select(*columns)
    counts = word_counts.select(F.col("key").alias("word"), F.col("n").alias("count"))

    # What the words after a context leave to all others, by pairs and by single words.
    kept = F.col("n") - sum((F.col(c) * r * (1 - d) for r, (c, d) in enumerate(zip(FEW, discount), 1)), F.lit(0.0))
    after = (of_kind("context", "key", "n", kept.alias("mass"), F.col("gain").alias("own"))
             .unionByName(of_kind("after", "key", "word").join(counts, "word")
                          .select("key", F.lit(0).alias("n"), F.lit(0.0).alias("mass"), ((F.col("count") + ADDED) / norm).alias("own")))
             .groupBy("key").agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"), F.sum("own").alias("own"))
             .select(F.col("key").alias("word"), F.log10((1 - F.col("mass") / (F.col("n") + 1)) / (1 - F.col("own"))).alias("backoff")))

    none, more = F.lit(0.0), F.log10((F.col("count") + ADDED) / ADDED) * F.col("n")
    discounted = sum((F.coalesce(F.col(c), F.lit(0)) * math.log10(d) for c, d in zip(FEW, discount)), F.coalesce("gain", none))
    parts = of_kind("text", "key", "doc_id", "n_tokens", "n_known", "base_score", discounted.alias("score"))
    for other in (of_kind("unseen", "key", "word", "n").join(after, "word").select("key", (F.col("backoff") * F.col("n")).alias("score")),
                  of_kind("rare", "key", "word", "n", "n1").join(counts, "word")
                  .select("key", F.col("n").alias("n_known"), more.alias("base_score"), (more * F.col("n1")).alias("score"))):
        parts = parts.unionByName(other, allowMissingColumns=True)
    return (parts.groupBy("key").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
            .select("doc_id", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
