"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked.  The
fingerprint is cut into so few segments that, for linked fingerprints, one
segment differs in at most one bit.  Each segment is indexed once per bit with
that bit wiped out, so such segments share an entry: links come from an
equality join, checked on the whole fingerprints.  Copies share a fingerprint
and enter the join as one row.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; rows with an equal id count as one document each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import components
from attrition.llm.scratch import saved

BITS = 64
SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str, shingle_words: int) -> int:
    """The bits that are set in over half of the shingles' hashes."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*parts))], ">u8")
    ones = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text's word shingles as a signed 64-bit number."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return hashed(text)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct numbers in column ``fingerprint``
    that differ in at most ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    width = -(-BITS // segments)
    wiped = []
    for start in range(0, BITS, width):
        ones = (1 << min(width, BITS - start)) - 1
        for bit in range(min(width, BITS - start)):
            segment = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit(ones & ~(1 << bit)).cast("long"))
            wiped.append(F.struct(F.lit(start + bit).alias("bit"), segment.alias("rest")))
    entries = prints.select("fingerprint", F.explode(F.array(*wiped)).alias("key")).select("fingerprint", "key.*")
    # Spark would judge the entries' size by that of the fingerprints and broadcast them, 64 times as many.
    a, b = entries.hint("merge").alias("a"), entries.alias("b")
    differs = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differs) <= max_bits))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id among the documents it is linked to, directly or through others."""
    prints = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("fingerprint")),
                   "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = components(links(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    of_component = (grouped.join(first, "fingerprint").groupBy("component").agg(F.min("first_id").alias("linked_id")))
    ids = (first.join(grouped, "fingerprint", "left").join(of_component, "component", "left")
           .select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
