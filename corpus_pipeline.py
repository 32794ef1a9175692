"""Cleans a document table for language-model training, stage by stage.

``STAGES`` lists (name, function); every function takes (spark, docs, data_dir)
and returns a DataFrame.  ``run`` applies them in order to the ``documents``
table and writes each result, which the next stage reads.  All stages but the
last keep the columns of ``documents``, whatever their names; the last adds the
pieces' ids.

Defined results: a null text counts as an empty one, which the quality rules
reject.  Rows are judged by their own text, so rows without an id or with a
repeated one are cleaned like all others.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import decontaminate, jobs, line_dedup, pieces, quality, simhash
from attrition.llm.scratch import new_folder, saved


def packed(docs: DataFrame) -> DataFrame:
    """Id, text and the whole row as one column, safe from the names that operators add."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: str) -> DataFrame:
    """The columns of ``docs``; ``changed`` ones are taken from the operator's result."""
    return rows.select(*[F.col(changed[c] if c in changed else f"__row.`{c}`").alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every rule for prose."""
    return unpacked(quality.ledger(packed(docs)).where(~quality.fails_policy("prose-1")), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    return unpacked(line_dedup.drop_shared_lines(packed(docs), line_dedup.LineIndex(spark, new_folder(spark, "lines"))), docs, text="text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with near-equal fingerprints, one row stays: that with the
    smallest id, then text hash; a missing id comes last."""
    keyed = packed(docs).withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")))
    found = simhash.near_duplicates(keyed, doc_id="row_key").groupBy(F.col("doc_id").alias("row_key"))
    copies = saved(found.agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n")).where("row_key <> first or n > 1"), "copies")
    # Only rows that repeat both id and text are left to be told apart.
    repeated = keyed.join(copies.where("row_key = first"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return unpacked(keyed.join(copies, "row_key", "left_anti").unionByName(repeated), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids and source spans of every document that is left."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
