"""Ranked lexical search with bit-sliced Bloom signatures.

``search`` ranks every document for every query by an integer form of BM25.
Documents are taken in blocks.  A block's signature is a table of bits with one
row per hash value and one column per document: a document sets the rows of its
terms, so the rows of a query's term overestimate where the term occurs.
Further rows say "at least 2, 4, 8 times".  Added up with the terms' weights,
the slices give an upper bound of each document's score.  A document is scored
exactly unless that bound is below the score of the k-th best document found
so far, so the result is that of scoring everything.

Scores: N documents hold a term, with L terms in all; a document has n terms.
A term in df documents weighs ``w = floor(1000 * ln((2N+2) / (2df+1)))``; with tf
occurrences it adds ``w * (10^9 * tf div (1000 * tf + 8 * m))``, where
``m = 10 + 90 * n * N div L``.

Defined results: terms are runs of ASCII letters, digits and non-ASCII
characters, only A-Z lower-cased.  A null or empty text has no terms and is
never found.  Rows that share a query id are one query.  Repeated documents
are ranked one by one; equal scores by ascending id, a null id last.  Document
ids are numbers.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrition.llm.scratch import saved

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Rows of a signature, and rows that each term sets.
ROWS, ROWS_PER_TERM = 8192, 2
#: A signature also tells whether a term occurs at least this often.
LEVELS = (1, 2, 4, 8)
#: Documents, and bytes of text, in one block.
BLOCK_DOCS, BLOCK_BYTES = 2048, 16 << 20
#: Distinct terms that one task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000
#: Queries whose terms are held at a time; more take further passes.
QUERIES_AT_ONCE = 5_000


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone


def term_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, documents, occurrences) over all documents; the row without a
    term counts the documents that hold any."""
    def counted(batches):
        held, total, documents, n = Counter(), Counter(), 0, 0

        def passed_on(extra=()):
            rows = [(t, c, total[t]) for t, c in held.items()] + list(extra)
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())], ["term", "documents", "occurrences"])

        for batch in batches:
            for value in batch.column(0):
                found = terms(value.as_py())
                total.update(found)
                held.update(set(found))
                documents, n = documents + bool(found), n + len(found)
            if len(held) > COUNTED_AT_ONCE:
                yield passed_on()
                held.clear()
                total.clear()
        yield passed_on([(None, documents, n)])

    return (docs.select(text).mapInArrow(counted, "term binary, documents long, occurrences long")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))


def weight(documents: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def gain(tf: int, m: int) -> int:
    return 10 ** 9 * tf // (1000 * tf + 8 * m)


def signature_rows(hashes: np.ndarray, level: int) -> np.ndarray:
    """The rows that terms with these hashes set at a level, one column per term."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return np.stack([(mixed >> np.uint64(20 + 20 * k)) % np.uint64(ROWS) for k in range(ROWS_PER_TERM)]).astype(np.int64)


class Block:
    """Some documents with their signature."""

    def __init__(self, ids: list, counts: list[Counter], documents: int, occurrences: int):
        self.ids, self.counts = ids, counts
        self.m = [10 + 90 * c.total() * documents // occurrences for c in counts]
        sizes = [len(c) for c in counts]
        column = np.repeat(np.arange(len(ids)), sizes)
        hashes = np.fromiter((zlib.crc32(t) for c in counts for t in c), np.uint32, sum(sizes))
        tf = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
        bits = np.zeros((ROWS, len(ids)), bool)
        for level in LEVELS:
            often = tf >= level
            for rows in signature_rows(hashes[often], level):
                bits[rows, column[often]] = True
        self.slices = np.packbits(bits, axis=1)
        # What a level can add: the gain just below the next level, less what lower levels gave.
        m = np.array(self.m, np.float64)
        most = [1e9 * tf / (1000 * tf + 8 * m) for tf in (level - 1 for level in LEVELS[1:])]
        self.steps = np.diff(np.array([0 * m, *most, 0 * m + 1e6]), axis=0)

    def bounds(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document's score is above its bound."""
        total = np.zeros(len(self.ids))
        for level, step in zip(LEVELS, self.steps):
            common = np.bitwise_and.reduce(self.slices[signature_rows(hashes, level)], axis=0)
            present = np.unpackbits(common, axis=1, count=len(self.ids))
            total += step * (weights @ present.astype(np.float32))
        return total * (1 + 1e-5)  # covers what single precision loses

    def score(self, place: int, query: list[tuple[bytes, int]]) -> int:
        count, m = self.counts[place], self.m[place]
        return sum(w * gain(count[t], m) for t, w in query if t in count)


def _order(doc_id) -> tuple:
    """Sorts larger for what ranks first among equal scores."""
    return (0, 0) if doc_id is None else (1, -doc_id)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query id, rank, doc_id, score) of every query's ``k`` best documents."""
    spark = docs.sparkSession
    statistics = saved(term_statistics(docs, text), "terms")
    whole = statistics.where("term is null").first()
    documents, occurrences = (whole["documents"], whole["occurrences"]) if whole else (0, 0)
    schema = (StructType().add(query_id, queries.schema[query_id].dataType).add("doc_id", docs.schema[doc_id].dataType)
              .add("score", "long"))

    def distinct_terms(batches):
        for batch in batches:
            rows = [(i, t) for i, value in enumerate(batch.column(query_text)) for t in set(terms(value.as_py()))]
            yield pa.RecordBatch.from_arrays([batch.column(query_id).take(pa.array([i for i, _ in rows], pa.int64())), pa.array([t for _, t in rows], pa.binary())], ["query", "term"])

    term_schema = StructType().add("query", queries.schema[query_id].dataType).add("term", "binary")
    wanted = queries.select(query_id, query_text).mapInArrow(distinct_terms, term_schema).distinct()
    weighted = wanted.join(statistics, "term").groupBy("query").agg(F.collect_list(F.struct("term", "documents")).alias("terms"))
    group = F.pmod(F.xxhash64("query"), F.lit(-(-weighted.count() // QUERIES_AT_ONCE) or 1))
    weighted = saved(weighted.withColumn("part", group), "queries")

    def best_in(part: DataFrame) -> DataFrame:
        held = spark.sparkContext.broadcast([
            (row["query"], sorted(((bytes(t["term"]), weight(documents, t["documents"])) for t in row["terms"]), key=lambda x: -x[1]))
            for row in part.collect()])

        def ranked(batches):
            best = defaultdict(list)  # per query a heap of (score, order, id), the worst of the k best first
            prepared = [(i, q, np.array([zlib.crc32(t) for t, _ in q], np.uint32), np.array([w for _, w in q], np.float32)) for i, (_, q) in enumerate(held.value)]

            def rank(block: Block) -> None:
                for i, query, hashes, weights in prepared:
                    heap = best[i]
                    bounds = block.bounds(hashes, weights)
                    places = np.flatnonzero(bounds >= (heap[0][0] if len(heap) == k else 1))
                    for place in places[np.argsort(-bounds[places], kind="stable")]:
                        if len(heap) == k and bounds[place] < heap[0][0]:
                            break
                        score = block.score(place, query)
                        if score > 0:
                            entry = (score, _order(block.ids[place]), block.ids[place])
                            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)

            ids, counts, size = [], [], 0
            for batch in batches:
                for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = terms(value.as_py())
                    if found:
                        ids.append(name)
                        counts.append(Counter(found))
                        size += sum(map(len, counts[-1]))
                    if len(ids) == BLOCK_DOCS or size > BLOCK_BYTES:
                        rank(Block(ids, counts, documents, occurrences))
                        ids, counts, size = [], [], 0
            if ids:
                rank(Block(ids, counts, documents, occurrences))
            rows = [(held.value[i][0], name, score) for i, heap in best.items() for score, _, name in heap]
            yield pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], t) for j, t in enumerate(types)], [query_id, "doc_id", "score"])

        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in schema.fields]
        return docs.select(doc_id, text).mapInArrow(ranked, schema)

    parts = sorted(r["part"] for r in weighted.select("part").distinct().collect())
    found = None
    for part in parts:
        some = best_in(weighted.where(F.col("part") == part))
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = spark.createDataFrame([], schema)
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(query_id, "rank", "doc_id", "score"))
