"""Removal of lines that many documents share.

An index keeps one entry per line and document, as hashes, in runs sorted by
hash.  A new batch of documents adds a run of its own; when a level has gathered
``FANOUT`` runs they are merged into one run of the next level, so an entry is
rewritten a few times only, however many batches come.  The batch is then
merged with all runs, and loses the lines that enough other documents hold.

Lines are compared without white space at their ends and without regard to
the case of A-Z.  Only the document with the largest id keeps a shared line.

Defined results: a null text is one empty line and stays null unless a line of
it is dropped; a row without an id counts as the smallest id; rows equal in id
and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.scratch import new_folder
from attrition.sources.storage import read_latest, write_snapshot

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FANOUT = 4
#: Parts that the entries of one line are split into, as some lines are in most documents.
PARTS = 64


def line_key(line: Column) -> Column:
    """What two lines must share to be equal.  ``lower`` is much faster than
    ``translate`` and means the same where A-Z are the only capitals."""
    bare = F.btrim(line, F.lit(SPACE))
    other_capitals = r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]"
    return (F.when((F.octet_length(bare) == F.length(bare)) | ~bare.rlike(other_capitals), F.lower(bare))
            .otherwise(F.translate(bare, UPPER, UPPER.lower())))


def text_id(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


class LineIndex:
    """Levelled runs of line hashes in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        found = read_latest(spark, f"{folder}/manifest", "level int, run string")
        self.runs = [(r["level"], r["run"]) for r in found.collect()] if found is not None else []

    def entries(self) -> DataFrame:
        """One entry per line and document, even if a document was added more than once."""
        found = self.spark.read.parquet(*[path for _, path in self.runs])
        return found.dropDuplicates(["line_hash", "line_check", "doc_id", "text_id"]) if len(self.runs) > 1 else found

    def add(self, docs: DataFrame, doc_id: str, text: str, min_chars: int) -> None:
        """Write the batch's run, then merge the levels that are full."""
        lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
        entries = (docs.select(F.col(doc_id).alias("doc_id"), text_id(text).alias("text_id"), F.posexplode(lines).alias("place", "line"))
                   .where(F.length("line") >= min_chars)
                   .select("doc_id", "text_id", "place", line_key(F.col("line")).alias("key"))
                   .where(F.length("key") >= min_chars)
                   .select(F.xxhash64("key").alias("line_hash"), F.xxhash64(F.lit(1), "key").alias("line_check"),
                           "doc_id", "text_id", "place"))
        merged = (entries.groupBy("line_hash", "line_check", "doc_id", "text_id")
                  .agg(F.sort_array(F.collect_set("place")).alias("places")))
        self.runs.append((0, self.write(merged)))
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= FANOUT:
            both = self.spark.read.parquet(*[path for _, path in full]).dropDuplicates(
                ["line_hash", "line_check", "doc_id", "text_id"]).repartition("line_hash")
            self.runs = [run for run in self.runs if run[0] != level] + [(level + 1, self.write(both))]
            level += 1
        write_snapshot(self.spark.createDataFrame(self.runs, "level int, run string").coalesce(1), f"{self.folder}/manifest")

    def write(self, entries: DataFrame) -> str:
        path = new_folder(self.spark, "line-run")
        entries.sortWithinPartitions("line_hash").write.parquet(path)
        return path

    def shared(self, min_docs: int) -> DataFrame:
        """(doc_id, text_id, places): the lines each document loses."""
        lines = ["line_hash", "line_check"]
        often = (self.entries().groupBy(*lines).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_id"))
                 .where(F.col("n_docs") >= min_docs)
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
        part = F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(PARTS)).cast("int")
        # The shared lines grow with the documents, so they are never broadcast.
        return (self.entries().withColumn("part", part).join(often.hint("merge"), [*lines, "part"])
                .where("last_id IS NOT NULL AND (doc_id IS NULL OR doc_id < last_id)")
                .groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list("places")).alias("places")))


def drop_shared_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` added to ``index`` and returned without the lines of at least
    ``min_chars`` characters that at least ``min_docs`` indexed documents hold,
    plus ``n_lines`` (before) and ``n_dropped``."""
    index.add(docs, doc_id, text, min_chars)
    lost = index.shared(min_docs).select(F.col("doc_id").alias("__lost_id"), F.col("text_id").alias("__lost_text"),
                                         F.col("places").alias("__places"))
    joined = docs.join(lost, F.col(doc_id).eqNullSafe(F.col("__lost_id")) & (text_id(text) == F.col("__lost_text")), "left")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__places"))
    kept = F.array_join(F.transform(places, lambda i: F.get(F.col("__lines"), i)), "\n")
    return (joined.withColumn("__lines", lines)
            .withColumns({text: F.when(F.col("__places").isNull(), F.col(text)).otherwise(kept),
                          "n_lines": F.size("__lines").cast("long"),
                          "n_dropped": F.coalesce(F.size("__places"), F.lit(0)).cast("long")})
            .drop("__lines", "__places", "__lost_id", "__lost_text"))
