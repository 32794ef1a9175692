"""All stages of the corpus pipeline on odd rows made up for the test."""

import os
import random

import pytest

import corpus_pipeline

CLASHES = ["n_words", "failed_rules", "n_lines", "n_dropped", "row_key", "fingerprint", "component_id", "first", "places"]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of a and to in is that house river people they water small carry evening quickly".split()) + rng.choice(["", "", "s", "ing", "ed"])
                    for _ in range(words)) + "."


@pytest.fixture
def folder(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    leak = "Which seven wizards mixed a poison in the tall glass jar while the quick brown fox was asleep?"
    rows = [(i, prose(i)) for i in range(6)] + [(3, prose(3)), (None, prose(20)), (None, prose(21) + " " + leak), (7, prose(22) + " " + leak), (7, prose(23)), (8, None), (9, "")]
    schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHES)
    docs = spark.createDataFrame([(*row, *CLASHES) for row in rows], schema)
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("some", "none"):
        spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    return tmp_path


def test_rows_are_cleaned_whatever_their_ids_and_columns(spark, folder):
    found = corpus_pipeline.run(spark, str(folder / "some"))
    assert found.columns == ["doc_id", "text", *CLASHES, "pieces"]
    rows = found.collect()
    expected = [*[(i, prose(i)) for i in range(6)], (7, prose(23)), (None, prose(20))]
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(expected, key=str)
    assert all([r[c] for c in CLASHES] == CLASHES and len(r.pieces.ids) > 100 for r in rows)


def test_an_empty_table_stays_empty(spark, folder):
    assert corpus_pipeline.run(spark, str(folder / "none")).count() == 0
