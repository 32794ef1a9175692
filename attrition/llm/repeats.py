"""Removal of long passages that occur more than once, byte by byte.

Two passages of ``LENGTH`` bytes are equal exactly if they are neighbours in
the order of all suffixes, compared on their first ``LENGTH`` bytes.  No task
can hold that order for a whole corpus, so it is built in pieces that equal
passages always share:

1. Every passage is filed under the smallest hash among its short substrings.
   Consecutive passages of a document with the same smallest hash form a run.
2. Runs whose smallest hash occurs nowhere else hold no repeat.  Runs that are
   equal as a whole repeat as a whole.
3. For the other runs, one copy of each lists its passages' fingerprints; these
   are ordered bucket by bucket, and a passage next to an equal one repeats.

Fingerprints have 64 bits.  All copies are removed, the first one too.

Defined results: a null text is empty; texts shorter than a passage stay whole;
rows equal in id and text are separate copies of each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.scratch import saved

LENGTH = 400
SHORT = 50
#: Bytes of a text that are hashed at a time.
BLOCK = 1 << 20
#: Runs whose passages one bucket orders, on average.
BUCKET_RUNS = 4_000
#: Parts that the copies of one run are split into, as some are in most documents.
PARTS = 64
RUN = "struct<low:bigint,start:int,n:int,whole:bigint,alone:boolean>"
BASE = np.uint64(0x9E3779B97F4A7C15)
CODES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    size, inverse = BLOCK + LENGTH + 1, np.uint64(pow(int(BASE), -1, 1 << 64))
    both = np.full((2, size), [[BASE], [inverse]], np.uint64)
    both[:, 0] = 1
    return tuple(np.multiply.accumulate(both, axis=1))


def mixed(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sums(text: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any substring follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[text] * powers()[0][:len(text)], dtype=np.uint64)])


def hashed(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((total[end] - total[start]) * powers()[1][start])


def slide(values: np.ndarray, width: int, best: np.ufunc, filler: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    size = len(values) - width + 1
    table = np.concatenate([values, np.full(-len(values) % width, filler, np.uint64)]).reshape(-1, width)
    left = best.accumulate(table, 1).ravel()
    right = best.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    return best(right[:size], left[width - 1:width - 1 + size])


def runs(text: bytes) -> list[dict]:
    """Runs of passages with the same smallest hash, with the hash of the bytes
    they cover; ``alone`` if that smallest substring occurs once in the run."""
    found, width = [], LENGTH - SHORT + 1
    for offset in range(0, len(text) - LENGTH + 1, BLOCK):
        block = np.frombuffer(text, np.uint8)[offset:offset + BLOCK + LENGTH - 1]
        total, at = sums(block), np.arange(len(block) + 1)
        short = hashed(total, at[:-SHORT], at[SHORT:])
        low = slide(short, width, np.minimum, 2**64 - 1)
        start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        n = np.diff(np.append(start, len(low)))
        whole = hashed(total, start, start + n - 1 + LENGTH)
        around = np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)])
        anchors = np.flatnonzero(short == slide(around, width, np.maximum, 0))
        again = short[anchors[1:]][(short[anchors[1:]] == short[anchors[:-1]])]
        alone = ~np.isin(low[start], again)
        found += [dict(low=a, start=b + offset, n=c, whole=d, alone=e) for a, b, c, d, e in zip(
            low[start].view(np.int64).tolist(), start.tolist(), n.tolist(), whole.view(np.int64).tolist(), alone.tolist())]
    return found


def repeated(buckets: pa.Table) -> pa.Table:
    """Which passages of a bucket's runs have an equal neighbour in their order."""
    prints = [np.frombuffer(p.as_py(), np.uint64) for p in buckets["prints"]]
    places = [np.frombuffer(p.as_py(), np.int32) for p in buckets["places"]]
    flat, run, place = np.concatenate(prints), np.repeat(np.arange(len(prints)), [len(p) for p in prints]), np.concatenate(places)
    order = np.argsort(flat, kind="stable")
    same = flat[order[1:]] == flat[order[:-1]]
    hit = np.zeros(len(flat), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    run, place = run[hit], place[hit]
    new = np.concatenate([[True], (run[1:] != run[:-1]) | (place[1:] != place[:-1] + 1)]) if len(run) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(run))[:len(first)] - 1
    keys = buckets.select(["low", "whole", "n"]).take(run[first])
    return keys.append_column("begins", pa.array(place[first], pa.int32())).append_column("ends", pa.array(place[last] + 1, pa.int32()))


def without(text: bytes, begins: list[int], ends: list[int]) -> dict:
    """The bytes outside the passages that start at begins .. ends - 1."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, np.array(begins, np.int64), 1)
    np.add.at(change, np.array(ends, np.int64) - 1 + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
    return {"kept": np.frombuffer(text, np.uint8)[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": spans}


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, ``kept`` (binary: a cut can split a
    character), n_bytes, n_removed and n_spans, the removed stretches."""
    @F.arrow_udf(f"array<{RUN}>")
    def find_runs(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("low", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("whole", pa.int64()), ("alone", pa.bool_())]))
        return pa.array([runs((t or "").encode()) for t in texts.to_pylist()], kind)

    @F.arrow_udf("array<struct<low:bigint,whole:bigint,n:int,part:int,prints:binary,places:binary>>")
    def list_passages(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for t, todo in zip(texts.to_pylist(), wanted.to_pylist()):
            data, rows = np.frombuffer((t or "").encode(), np.uint8), []
            for run in todo:
                total, at = sums(data[run["start"]:run["start"] + run["n"] - 1 + LENGTH]), np.arange(run["n"])
                prints = hashed(total, at, at + LENGTH)
                part = prints % np.uint64(run["parts"])
                rows += [dict(low=run["low"], whole=run["whole"], n=run["n"], part=k, prints=prints[part == k].tobytes(),
                              places=at[part == k].astype(np.int32).tobytes()) for k in np.unique(part).tolist()]
            out.append(rows)
        kind = pa.list_(pa.struct([("low", pa.int64()), ("whole", pa.int64()), ("n", pa.int32()), ("part", pa.int32()),
                                   ("prints", pa.binary()), ("places", pa.binary())]))
        return pa.array(out, kind)

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), begins.to_pylist(), ends.to_pylist())
        return pa.array([without((t or "").encode(), b or [], e or []) for t, b, e in rows],
                        pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    text_id = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")
    same = lambda other: F.col("doc_id").eqNullSafe(F.col(f"{other}_doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(f"{other}_text"))
    found = saved(source.select("doc_id", text_id, F.explode(find_runs("text")).alias("run")).select("doc_id", "text_id", "run.*"), "runs")

    key = ["low", "whole", "n"]
    # The document that lists the passages of equal runs: any one will do.
    kinds = found.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.min("alone").alias("alone"),
                                    F.min(F.struct("doc_id", "text_id", "start")).alias("at"))
    per_low = kinds.groupBy("low").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("total"))
    known = saved(kinds.join(per_low, "low").where("total > 1 OR NOT alone"), "shared-runs")
    unsure = known.where("kinds > 1 OR (copies = 1 AND NOT alone)")
    wanted = (unsure.withColumn("parts", F.ceil(F.col("kinds") / BUCKET_RUNS).cast("int"))
              .groupBy(F.col("at.doc_id").alias("w_doc"), F.col("at.text_id").alias("w_text"))
              .agg(F.collect_list(F.struct(*key, "at.start", "parts")).alias("wanted")))
    buckets = max(1, unsure.count() // BUCKET_RUNS)
    passages = (source.join(wanted, same("w")).dropDuplicates(["w_doc", "w_text"])
                .select(F.explode(list_passages("text", "wanted")).alias("p")).select("p.*")
                .withColumn("bucket", F.pmod(F.xxhash64("low", "part"), F.lit(buckets))))
    partly = (passages.groupBy("bucket").applyInArrow(repeated, "low bigint, whole bigint, n int, begins int, ends int"))
    wholly = known.where("copies > 1").select(*key, F.lit(0).alias("begins"), F.col("n").alias("ends"))
    verdicts = saved(partly.unionByName(wholly), "repeated-passages").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(PARTS)).cast("int")
    # The verdicts grow with the documents, so they are never broadcast.
    cuts = (found.withColumn("part", part).join(verdicts.hint("merge"), [*key, "part"])
            .groupBy(F.col("doc_id").alias("c_doc"), F.col("text_id").alias("c_text"))
            .agg(F.collect_list(F.col("start") + F.col("begins")).alias("begins"), F.collect_list(F.col("start") + F.col("ends")).alias("ends")))
    return (source.join(cuts, same("c"), "left")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), cut("text", "begins", "ends").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
