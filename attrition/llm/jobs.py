"""Named jobs over the corpus tables: ``documents``, ``pages``, ``labels`` and
``benchmark`` in one data folder.  Each takes (spark, data_dir)."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import bpe, decontaminate, katz, lexical, line_dedup, main_text, pieces, quality, repeats, simhash, toxicity, unigram, whitening
from attrition.llm.scratch import new_folder
from attrition.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model(folder: str | None = None) -> bytes:
    """The 32k piece model in ``folder``, by default ``$TOKENIZER_DIR``."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: number of ids and digests of both."""
    model, columns = piece_model(), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digests(batches):
        # One step for all, so that a task has one process and no ids travel.
        use = pieces.codec(model)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for whole in batches:
            for start in range(0, whole.num_rows, pieces.TEXTS_AT_ONCE):
                batch = whole.slice(start, pieces.TEXTS_AT_ONCE)
                ids = [found[0].tolist() for found in use.encode([text or "" for text in batch.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([digest(",".join(map(str, x))) for x in ids], pa.string()),
                    pa.array([digest(use.decoder.decode(x) if x else "") for x in ids], pa.string())], columns)

    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of two policies."""
    entries = quality.ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          quality.fails_policy("base").alias("base_failed"),
                          (~quality.fails_policy("prose-1")).alias("kept"), "failed_rules")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    index = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    kept = line_dedup.drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"), index)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, exact or edited."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of toxic wording in every document."""
    return toxicity.severity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the piece vocabulary's own scores."""
    return table(spark, data_dir, "documents").select("doc_id", unigram.token_count("text", piece_model()).alias("n_tokens"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 400-byte passages that occur more than once."""
    kept = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document under a model learnt from nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = table(spark, data_dir, "documents")
    scored = katz.log_probability(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_vocabulary(folder: str | None = None) -> str:
    """The 50k byte-level tokenizer in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded by byte-level BPE: number of ids and digests of both."""
    definition = byte_vocabulary()
    encoded = bpe.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), definition)
    digests = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(digests, definition).select("doc_id", "n_tokens", "ids_sha256", sha256("text").alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components, each with unit variance."""
    return whitening.whitened(table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
