"""Corpus operators against brute force on small made-up texts: nulls, empty
and blank texts, repeated rows, ties, long texts and columns with clashing names."""

import collections
import math
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from attrition.llm import decontaminate, katz, line_dedup, main_text, pieces, quality, repeats, simhash, toxicity, unigram
from attrition.llm.scratch import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"
LINE = "A line of more than forty characters that Many documents É share"


def made_up(seed=1, rows=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = [(i, text(rng.randint(1, 60)) + "\n" + text(5)) for i in range(rows)]
    passage = text(150)
    out += [(100 + i, text(9) + " " + passage + "\n" + (LINE.upper().replace("É", "É") if i % 2 else f"\t{LINE} ") + "\n" + text(4)) for i in range(7)]
    out += [(200, None), (201, ""), (202, " \n\t"), (203, out[3][1]), (203, out[3][1]), (204, "x " * 3000), (205, "  two  spaces ▁ <s>\x00")]
    return [(i, t, "clash") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_piece_ids_and_spans_equal_the_library(docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.encode_texts(docs, model).withColumn("back", pieces.decoded("pieces.ids", model)).collect()
    for row in rows:
        expected = library.encode(row.text or "", return_type="proto").pieces
        assert row.pieces.ids == [p.id for p in expected]
        assert list(zip(row.pieces.begins, row.pieces.ends)) == [(p.begin, p.end) for p in expected]
        assert row.back == library.decode(row.pieces.ids)


def test_character_map_normalises_like_the_library(model):
    folder = os.path.join(os.path.dirname(sentencepiece.__file__), "package_data")
    if not os.path.exists(f"{folder}/nmt_nfkc.bin"):
        pytest.skip("the library ships no character map")
    blob = open(f"{folder}/nmt_nfkc.bin", "rb").read()

    def field(number, data):
        size, out = len(data), bytes([number << 3 | 2])
        while size > 127:
            out, size = out + bytes([size & 127 | 128]), size >> 7
        return out + bytes([size]) + data

    changed = model + field(3, field(2, blob) + b"\x20\x01")
    library, own = sentencepiece.SentencePieceProcessor(model_proto=changed), pieces.Codec(changed)
    for text in ["ﬁne  ①２ｶﾞ café ", "  ", "Å ½ ㌔\n", "plain"]:
        assert own.normalise(text)[0] == library.normalize(text)
        assert own.encode([text])[0][0].tolist() == library.encode(text)


def test_token_counts_equal_a_unigram_tokenizer(docs, model):
    from tokenizers import Tokenizer, models
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    name = lambda i: f"\ue000{i}" if library.is_control(i) else library.id_to_piece(i)  # text never matches these
    scores = [(name(i), library.get_score(i)) for i in range(library.vocab_size())]
    exact = Tokenizer(models.Unigram(scores, unk_id=0, byte_fallback=True))
    for row in docs.withColumn("n", unigram.token_count("text", model)).collect():
        text = "▁" + row.text.replace(" ", "▁") if row.text else ""
        assert row.n == len(exact.encode(text).ids)


def test_quality_measurements_and_policies(docs):
    entries = quality.ledger(docs)
    for row in entries.collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(*[words[k:] for k in range(5)]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert bool(row.failed_rules & 3) == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    found = {r.rule: r for r in quality.ablation(entries, "base").collect()}
    assert found["few_words"].rejected == entries.where("n_words < 10").count()
    assert found["few_words"].rejected_alone == entries.where("failed_rules & 3 = 1").count()
    assert quality.ledger(docs.limit(0)).where(~quality.fails_policy("prose-1")).count() == 0


def shared_lines_dropped(rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate({i: i + 32 for i in range(65, 91)})
    holders = collections.defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    lost = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    return {i: "\n".join(x for x in (text or "").split("\n") if not lost(i, x)) for i, text, _ in rows}


def test_shared_lines_stay_in_one_document(spark, docs):
    index = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    got = {r.doc_id: r.text or "" for r in line_dedup.drop_shared_lines(docs, index).collect()}
    assert got == shared_lines_dropped(made_up()) and LINE.lower() not in got[100].lower()


def test_line_index_over_batches_equals_one_batch(spark, docs):
    folder = new_folder(spark, "lines")
    for part in range(6):
        batch = docs.where(F.pmod("doc_id", F.lit(6)) == part)
        line_dedup.LineIndex(spark, folder).add(batch, "doc_id", "text", 40)
    index = line_dedup.LineIndex(spark, folder)
    assert max(level for level, _ in index.runs) == 1
    whole = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    whole.add(docs, "doc_id", "text", 40)
    sets = lambda x: {(r.doc_id, tuple(sorted(r.places))) for r in x.shared(5).collect()}
    assert sets(index) == sets(whole)


def test_a_batch_sent_twice_changes_nothing(spark):
    rows = spark.createDataFrame([(i, f"{LINE}\nown {i}", "x") for i in range(3)] + [(9, f"{LINE} and more of it\n" * 2, "x")], SCHEMA)
    index = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    for _ in range(6):
        assert {r.n_dropped for r in line_dedup.drop_shared_lines(rows, index, min_docs=4).collect()} == {0}
    found = line_dedup.drop_shared_lines(rows, index, min_docs=3).collect()
    assert {r.doc_id: r.n_dropped for r in found} == {0: 1, 1: 1, 2: 0, 9: 0}


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs, max_bits=5).collect()
    group = {r.fingerprint: r.fingerprint for r in rows}
    for _ in group:
        for a in group:
            for b in group:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 5:
                    group[a] = group[b] = min(group[a], group[b])
    first = {g: min(r.doc_id for r in rows if group[r.fingerprint] == g) for g in set(group.values())}
    assert all(r.component_id == first[group[r.fingerprint]] for r in rows)


def broadcast_rows_made_by_explode(df):
    """Broadcasts in the plan whose rows were multiplied after the last join."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(re.match(r"[\s:+\-]*", line)[0])
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            for below in lines[i + 1:]:
                if depth(below) <= depth(line) or "Join" in below:
                    break
                if "Generate explode" in below:
                    found.append(below)
    return found


def test_fingerprint_entries_are_not_broadcast(spark):
    prints = spark.range(50).select((F.col("id") * 7919).alias("fingerprint"))
    assert broadcast_rows_made_by_explode(simhash.links(prints, 2)) == []


def test_repeated_passages_are_not_broadcast(docs):
    assert broadcast_rows_made_by_explode(repeats.remove_repeats(docs)) == []


def test_shared_lines_are_not_broadcast(spark, docs):
    index = line_dedup.LineIndex(spark, new_folder(spark, "lines"))
    assert broadcast_rows_made_by_explode(line_dedup.drop_shared_lines(docs, index)) == []


def test_one_row_stays_of_near_duplicates_whatever_their_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, one), (2, two), (None, three)]))


def test_edited_benchmark_passages_are_found(spark, docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix poison in a tall glass jar"
    edited = item.replace("lazy", "sleepy").replace("seven ", "").replace("tall", "very tall")
    more = spark.createDataFrame([(1, f"before it {edited} after", "x"), (2, "the quick brown fox alone", "x"), (3, item.upper() + "!", "x")], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    got = {r.doc_id: r for r in decontaminate.contaminated(more.union(docs.where("doc_id > 199")), items).collect()}
    assert set(got) == {1, 3} and got[3].score == 1 and 0.6 < got[1].score < 1 and got[1].first_word == 2
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def leaks(spark, texts, *items):
    """(document, item) -> match, for texts and items numbered from 0."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(docs, benchmark).collect()}


def aligned_share(item, words):
    """Smith-Waterman over the whole text, cell by cell."""
    row, best = [0.0] * (len(words) + 1), 0.0
    for a in item:
        new = [0.0]
        for i, b in enumerate(words):
            new.append(max(0.0, row[i] + (1 if a == b else -0.5), row[i + 1] - 0.5, new[i] - 0.5))
        row, best = new, max(best, *new)
    return best / len(item)


@pytest.mark.parametrize("shared,bounds", [(decontaminate.SHARED, {}), (None, {}), (2, {"BROADCAST_MAX_ROWS": 0, "BROADCAST_WORDS": 0})])
def test_edited_passages_are_found_as_by_full_alignment(spark, monkeypatch, shared, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(decontaminate, name, value)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    # All items begin with one common phrase.
    items = ["which of the following is".split() + some(rng.randint(15, 30)) for _ in range(40)]
    texts = [some(40) + "which of the following is".split() + some(20) for _ in range(20)]
    for _ in range(120):
        words = []
        for word in rng.choice(items):
            edit = rng.random()
            words += [] if edit < 0.07 else [rng.choice(vocabulary)] if edit < 0.17 else [word, rng.choice(vocabulary)] if edit < 0.22 else [word]
        texts.append(some(rng.randint(0, 30)) + words + some(rng.randint(0, 30)))
    expected = {(d, i): share for d, text in enumerate(texts) for i, item in enumerate(items) if (share := aligned_share(item, text)) >= 0.5}
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs, benchmark, shared=shared).collect()}
    assert got.keys() <= expected.keys() and len(got) >= 0.97 * len(expected) > 90
    assert all(math.isclose(got[key], expected[key]) for key in got)
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept.isdisjoint(d for d, _ in got) and kept >= set(range(len(texts))) - {d for d, _ in expected}


def test_many_copies_of_one_edited_passage_are_found(spark):
    words = [f"w{i}" for i in range(20)]
    edited = " ".join("other" if i % 5 == 3 else word for i, word in enumerate(words))
    got = leaks(spark, [f"copy {i} {edited}" for i in range(12)], " ".join(words))
    assert len(got) == 12 and all(0.6 < r.score < 0.8 for r in got.values())


def test_passages_cut_off_by_the_start_of_a_document_are_found(spark):
    words = [f"w{i}" for i in range(20)]
    got = leaks(spark, [" ".join(words[1:]), " ".join(words[:1] + words[2:]), " ".join(words[6:]) + " and more"], " ".join(words))
    assert {key: r.first_word for key, r in got.items()} == {(0, 0): 0, (1, 0): 0, (2, 0): 0}


def test_lone_symbols_do_not_hide_a_passage(spark):
    got = leaks(spark, ["so 12 + 7 = 19 it is", "- yes -"], "12 + 7 = 19", "yes", "+ = -")
    assert {key: (r.score, r.first_word, r.last_word) for key, r in got.items()} == {(0, 0): (1, 1, 5), (1, 1): (1, 1, 1)}


def test_common_phrases_of_short_items_are_no_match(spark):
    texts = ["Lyon is the capital of good food", "What is the capital of Peru?", "Quiz: what is the capital of France?"]
    assert set(leaks(spark, texts, "What is the capital of France?")) == {(2, 0)}


def test_repeated_bytes_equal_brute_force(docs):
    rows = [(i, (t or "").encode()) for i, t, _ in made_up()]
    seen = collections.Counter(b[i:i + 400] for _, b in rows for i in range(len(b) - 399))
    expected = []
    for i, b in rows:
        gone = {k for j in range(len(b) - 399) if seen[b[j:j + 400]] > 1 for k in range(j, j + 400)}
        expected.append((i, len(b), len(gone), bytes(x for k, x in enumerate(b) if k not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected) and sum(x[2] for x in got) > 5000


@pytest.mark.parametrize("frequent", [katz.FREQUENT, 12])
def test_language_model_equals_brute_force(docs, monkeypatch, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    tokens = {i: [" "] + WORD.findall((t or "").translate({k: k + 32 for k in range(65, 91)})) + [""] for i, t, _ in made_up()}
    learnt = [tokens[i] for i, _, _ in made_up() if i % 10]
    counts = collections.Counter(w for t in learnt for w in t[1:])
    pairs = collections.Counter(p for t in learnt for p in zip(t, t[1:]))
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    own = lambda w: (counts[w] + 0.1) / norm
    having = collections.Counter(pairs.values())
    common = 6 * having[6] / having[1]

    def discount(r):
        share = ((r + 1) * having[r + 1] / (r * having[r]) - common) / (1 - common) if r <= 5 and common < 1 else 1
        return share if 0 < share < 1 else 1

    seen = lambda v, w: discount(pairs[v, w]) * pairs[v, w] / (counts[v if v != " " else ""] + 1)
    after = collections.defaultdict(list)
    for v, w in pairs:
        after[v].append(w)
    backoff = {v: (1 - sum(seen(v, w) for w in after[v])) / (1 - sum(map(own, after[v]))) for v in after}
    chance = lambda v, w: seen(v, w) if pairs[v, w] else backoff.get(v, 1) * own(w)
    unknown = 1 - sum(map(own, counts))
    for v in after:  # every context gives all words, unknown ones included, probability one together
        assert math.isclose(sum(chance(v, w) for w in counts) + backoff[v] * unknown, 1, rel_tol=1e-9)
    for row in katz.log_probability(docs, F.col("doc_id") % 10 != 0).collect():
        text = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(text) - 1, total)
        assert math.isclose(row.base_score, sum(math.log10(own(w)) for w in text[1:]), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(v, w)) for v, w in zip(text, text[1:])), rel_tol=1e-9)


def test_language_model_is_the_same_with_many_buckets(docs, monkeypatch):
    def scores():
        found = katz.log_probability(docs, F.col("doc_id") % 10 != 0).orderBy("doc_id", "n_tokens").collect()
        return [value for row in found for value in row]

    monkeypatch.setattr(katz, "FREQUENT", 40)
    one = scores()
    monkeypatch.setattr(katz, "BUCKET_BYTES", 1_000)
    assert scores() == pytest.approx(one, rel=1e-9)


def test_language_model_stores_no_row_per_pair_of_words(docs, monkeypatch):
    rows, saved = [], katz.saved

    def counted(df, name):
        table = saved(df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(katz, "saved", counted)
    assert katz.log_probability(docs, F.lit(True)).count() == len(made_up())
    texts = [WORD.findall((t or "").lower()) for _, t, _ in made_up()]
    assert rows and max(rows) < len({pair for t in texts for pair in zip(t, t[1:])}) / 4


def test_language_model_without_training_texts(docs):
    for row in katz.log_probability(docs, F.lit(False)).collect():
        assert (row.n_known, row.train_tokens, row.score) == (0, 0, pytest.approx(row.base_score))
    assert katz.log_probability(docs.limit(0), F.lit(True)).count() == 0


def test_pairs_of_rare_words_count_in_a_large_vocabulary(spark):
    words = [f"w{i}" for i in range(60_000)]
    rows = [(i, " ".join(words[i::60] * 4), "x") for i in range(60)] + [(100 + i, "seldom together", "x") for i in range(3)]
    got = {r.doc_id: r for r in katz.log_probability(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()}
    assert got[100].score > got[100].base_score + 6


def test_toxic_wording_is_graded(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choice("one two three four five six".split()) for _ in range(30)) + " nastyword" * (i % 5 == 0), "x") for i in range(400)]
    docs = spark.createDataFrame(texts + [(900, None, "x"), (901, "", "x")], SCHEMA)
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    got = {r.doc_id: r for r in toxicity.severity(docs, labels).collect()}
    assert all(got[i].toxic == (i % 5 == 0) for i in range(300, 400)) and not got[900].toxic and not got[901].toxic
    assert not any(r.toxic for r in toxicity.severity(docs, labels.limit(0)).collect())


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href=x>menu</a></nav>", ""),
    ("<body><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one\n two.<br><p>three</p></article><footer>end</footer>", "A & B\n\none two.\n\nthree"),
    ("<div class='comments'><p>a reader's words</p></div><div id=main><p>The article itself.</p><p>More of it &am", "The article itself.\n\nMore of it &am"),
    ("<div class='content with-sidebar'><article><p>The article.</p></article><div class='left-sidebar'>Aside</div></div>", "The article."),
    ("<div id='search-result'><p>All that was found.</p></div><div class=ad>Buy</div>", "All that was found."),
    ("<div class=sidebar><main><p>The article.</p></main></div><div id=comments><p>A reader's much longer words</p></div>", "The article."),
    ("<article><div><p>The article itself.</p><p><a href=a>One</a>, <a href=b>two</a></p></div><ul><li><a href=c>Source 1</a><li><a href=d>Source 2</a></ul></article>",
     "The article itself.\n\nOne, two\n\nSource 1\n\nSource 2"),
    ("<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><div><p>The article itself, at some length.</p><p>More of it.</p></div><div><p>And its last part.</p></div>",
     "The article itself, at some length.\n\nMore of it.\n\nAnd its last part."),
    ("<form action=/x><div class=menu>Menu</div><article><p>The whole article.</p></article><select><option>A</select></form>", "The whole article."),
    ("<form><nav><a href=a>Home</a></nav><div><p>A page without an article element, all of it in a form.</p></div></form>", "A page without an article element, all of it in a form."),
    ("<article><p>The article.</p></article><form><label>Your mail</label><input></form>", "The article."),
    ("<article><p title=don't>One.</p><p data-x='a>b' title=\"c>d\">Two.</p><p title=it's>Three.</p></article>", "One.\n\nTwo.\n\nThree."),
    ("<div><h1>Title</h1><div>" + "<p>One of the paragraphs of the article, at some length, with several words.</p>" * 4 + "</div><p>Short.</p>"
     "<div><p>The last part of the article, in a block of its own, at much the same length as those.</p></div><p>All rights reserved.</p></div>",
     "Title\n\n" + "One of the paragraphs of the article, at some length, with several words.\n\n" * 4
     + "Short.\n\nThe last part of the article, in a block of its own, at much the same length as those."),
    ("<script>var a='<p>no</p>'</script><p>yes", "yes")])
def test_main_text(html, text):
    assert main_text.extract(html or "") == text
