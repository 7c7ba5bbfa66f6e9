"""Corpus operators against brute force on small rows, odd rows included.

All texts, keys and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from harvestpanel.llm import decontamination, html, language, lm, mixing, quality, secrets, simhash, substrings, vectors
from harvestpanel.llm.sample_pages import labelled_pages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hits string, size string, rest string"
SYLLABLES = {"aa": "ba do ki lu".split(), "bb": "stro çen fim gré".split()}


def sentence(draw: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def rows() -> list[tuple]:
    """Documents in two languages, with nulls, empty and repeated rows."""
    draw = random.Random(3)
    texts = [(i, sentence(draw, lang, draw.randint(5, 90)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    texts += [(40, texts[3][1], "bb"), (41, texts[3][1] + " kiki", "bb"), (41, texts[3][1] + " kiki", "bb")]
    texts += [(42, None, None), (None, "", "aa"), (43, "... 123", None), (None, None, None)]
    return [(i, t, lang, None if i is None else f"s{i % 3}", 1, "h", "z", "r") for i, t, lang in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).cache()


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, rows()[0][1]), (2, "ba  DO, ki"), (2, "ba  DO, ki"), (3, None), (4, "..."), (None, rows()[1][1])]
    return spark.createDataFrame(items, "item_id long, text string")


def test_automaton_finds_what_brute_force_finds():
    draw = random.Random(1)
    for _ in range(200):
        items = [(str(i), [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 9))]) for i in range(4)]
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(30)]
        automaton = decontamination.SuffixAutomaton(items, 4)
        got = {(a, b, i) for a, b, of in automaton.stream([automaton.vocabulary.get(w, 0) for w in words]) for i in of}
        want = set()
        for i, item in items:
            n = min(4, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                want |= {(a, a + n, i) for a in range(len(words) - n + 1) if words[a : a + n] == item[k : k + n]}
        assert got == want


def test_passages_are_the_same_in_one_block_or_many(docs, benchmark):
    once = decontamination.find_passages(docs, benchmark).drop("rest")
    blocks = decontamination.find_passages(docs, benchmark, block_bytes=40).drop("rest")
    assert once.where("n_hit > 0").count() > 1
    assert once.exceptAll(blocks).count() == 0 and once.count() == len(rows())


def test_removed_passages_are_gone(docs, benchmark):
    kept = decontamination.remove_passages(docs, benchmark, max_coverage=1.0)
    assert kept.columns == docs.columns and kept.count() == len(rows())
    assert decontamination.find_passages(kept, benchmark).where("n_hit > 0").count() == 0


def test_mix_meets_targets_and_repeats(docs):
    mixed = mixing.mix(docs, weights=(50.0, 2.0, 1.0)).cache()
    assert mixed.count() == len(rows()) and mixed.where("taken > 3 * size or taken < 0").isEmpty()
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.max("target").alias("g"), F.max("source_size").alias("s"))
    assert all(abs(r.t - r.g) <= 1 and r.g <= 3 * r.s for r in sources.collect())
    assert mixed.exceptAll(mixing.mix(docs.repartition(5), weights=(50.0, 2.0, 1.0))).count() == 0
    words = mixing.repeated(mixed).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_mixed_documents_are_whole(spark):
    texts = [(i, f"line {i}\n" * (i % 7 + 1), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    assert not mixed.where("taken % size > 0").isEmpty()
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.text for r in got} <= {t for _, t, _ in texts}
    for r in mixed.groupBy("source").agg(F.max("target").alias("target"), F.max("size").alias("longest")).collect():
        assert abs(sum(len(g.text.split()) for g in got if g.source == r.source) - r.target) <= r.longest / 2 + 1


def test_copied_keys_are_examples_and_rare_ones_are_masked(spark):
    shown, own = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2
    texts = [(i, f"key {shown} end", f"o{i}") for i in range(6)] + [(6, f'Token = "{own}"', "o1"), (7, None, None), (8, "", "o2")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end, s.owners, s.live) for s in found[0]] == [(1, 4, 24, 6, False)]
    assert [(s.kind, s.start, s.live) for s in found[6]] == [(0, 0, True), (2, 9, True)] and found[7] == found[8] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert shown in clean[0] and own not in clean[6] and "[secret]" in clean[6] and len(clean) == 9


def test_digests_without_any_digit_are_found():
    assert [c[:3] for c in secrets.candidates("see " + "abcdef" * 4 + ".")] == [(2, 4, 28)]


@pytest.mark.parametrize("split", [simhash.ENTRY_SPLIT, 3])
def test_near_fingerprints_connect_like_all_pairs(spark, monkeypatch, split):
    monkeypatch.setattr(simhash, "ENTRY_SPLIT", split)
    draw = random.Random(9)
    prints = [draw.getrandbits(64) for _ in range(30)]
    for _ in range(150):
        near = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 7)):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(root[b] for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
            changed |= least < root[a]
            root[a] = min(root[a], least)
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    got = {r.node: r.root for r in simhash.components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == root


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and set(range(40)) <= set(ids) and 40 not in ids
    assert len(ids) == len(set(ids))


def test_language_is_right_on_unseen_texts(spark, docs):
    draw = random.Random(77)
    new = [(k, sentence(draw, k, 12)) for k in ("aa", "bb") * 10]
    model = language.train(docs)
    got = language.identify(spark.createDataFrame(new, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    assert language.keep_identified(docs).count() == len(rows()) - 4
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_documents_without_any_label_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled)
    assert kept.columns == docs.columns and kept.count() == language.keep_identified(docs).count() > 0


def test_much_copied_texts_are_learned(spark):
    draw = random.Random(6)
    few = [sentence(draw, "bb", 40) for _ in range(5)]
    texts = [("bb", 0, few[i % 5]) for i in range(3000)] + [("aa", 1, sentence(draw, "aa", 40)) for _ in range(60)]
    copied = spark.createDataFrame(texts, "lang string, quality int, text string")
    assert language.train(copied, training_texts=20).languages == ["aa", "bb"]
    got = quality.score_quality(copied, quality.train(copied, training_texts=20)).where("quality = 0")
    assert got.where("score > 0.5").isEmpty()


def test_code_lengths_are_a_distribution(docs):
    model = language.train(docs)
    k = int(model.symbol.max()) + 1
    assert np.allclose(np.exp2(-model.bits.astype(float)).reshape(-1, k).sum(1), 1, atol=1e-3)


def test_quality_tells_noise_from_prose(spark):
    draw = random.Random(5)
    noisy = lambda n: " ".join(w.upper() + "!!" for w in sentence(draw, "aa", n).split())
    rows_ = [(i, q, sentence(draw, "aa", 60) if q else noisy(60)) for i, q in enumerate([0, 1] * 60)]
    frame = spark.createDataFrame(rows_ + [(200, None, None), (201, 1, "")], "doc_id long, quality int, text string")
    got = quality.score_quality(frame, quality.train(frame.where("doc_id % 3 > 0"))).where("doc_id % 3 = 0 and doc_id < 200")
    assert all((r.score > 0.5) == (r.quality == 1) for r in got.collect())
    assert quality.score_quality(frame, quality.train(frame.limit(0))).where("score between 0 and 1").count() == len(rows_) + 2


@pytest.mark.parametrize("only", ["stro fim gré stro çen " * 9, ""])
def test_quality_learns_from_a_single_text(spark, only):
    draw = random.Random(8)
    texts = [(0, only)] + [(1, sentence(draw, "aa", 40)) for _ in range(30)]
    frame = spark.createDataFrame(texts, "quality int, text string")
    got = quality.score_quality(frame, quality.train(frame)).collect()
    assert all(r.score > 0.5 for r in got if r.quality) and (not only or all(r.score < 0.5 for r in got if not r.quality))


def test_frequent_endings_have_their_own_class(spark):
    words = [f"w{a}{b}{c}" for a in "abcd" for b in "efg" for c in "hijkl"]
    texts = spark.createDataFrame([(" ".join(words),)] * 3, "text string")
    model = lm.train(texts, lm.count_words(texts))
    assert set(lm.word_hashes(pa.array(words))[1]) <= set(model.endings)


def test_base_score_counts_words(docs):
    got = lm.score_texts(docs, docs, frequent_words=5).collect()
    texts = [(t or "").lower().split() + [None] for _, t, *_ in rows()]
    every = [w for t in texts for w in t]
    unit = len(every) + len(set(every)) + 1
    want = sorted(sum(np.log10((every.count(w) + 1) / unit) for w in t) for t in texts)
    assert np.allclose(sorted(r.base_score for r in got), want)
    assert all(r.n_known == r.n_tokens and r.train_tokens == len(every) for r in got)


def test_repeated_stretches_match_brute_force(spark):
    draw = random.Random(4)
    shared = [sentence(draw, "bb", 40) for _ in range(3)]
    texts = [" ".join(draw.choice(shared)[draw.randint(0, 60) :] if draw.random() < 0.5 else sentence(draw, "aa", 30) for _ in range(4)) for _ in range(25)]
    texts += ["ab" * 150, texts[0], None, "", "short"]
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in raw:
        for a in range(len(t) - 199):
            seen[t[a : a + 200]] = seen.get(t[a : a + 200], 0) + 1
    want = []
    for t in raw:
        gone = {b for a in range(len(t) - 199) if seen[t[a : a + 200]] > 1 for b in range(a, a + 200)}
        want.append(bytes(c for i, c in enumerate(t) if i not in gone))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = substrings.remove_repeats(frame).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == want and any(r.n_removed for r in got)


def test_vectors_link_like_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    data = [(i, (centres[i % 12] + draw.normal(size=8) * 0.25).tolist(), i % 2) for i in range(150)]
    data += [(150, data[0][1], 0), (151, None, 0), (152, [0.0] * 8, 0), (153, [float("nan")] * 8, 1), (154, data[0][1], None)]
    x = np.array([v for _, v, _ in data[:151]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([k for *_, k in data[:151]])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(151)
    for _ in range(151):
        root = np.array([root[n].min() for n in near])
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = vectors.link_vectors(frame, part=20).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got[:151]] == list(zip((near.sum(1) - 1).tolist(), root.tolist()))
    assert [(r.n_links, r.component_id, r.kept) for r in got[151:]] == [(0, i, True) for i in range(151, 155)]


def test_page_model_on_unseen_pages():
    model = html.train(labelled_pages())
    right = [
        (odds > 0) == bool(node.mark)
        for nodes in map(html.parse, labelled_pages(100, seed=99))
        for node, odds in zip(nodes, html.marginals(nodes, model))
        if node.tag == html.TEXT
    ]
    assert sum(right) / len(right) > 0.97
    page = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<p><b>Three<br></article><footer>&copy; us</footer>'
    assert html.main_text(page, model) == "A & B\nOne two\nThree"
    assert html.main_text(None, model) == html.main_text("", model) == ""


def test_all_stages_take_odd_and_empty_tables(spark, docs, benchmark, tmp_path):
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for frame in (plain, plain.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, frame, str(tmp_path))
            assert out.columns[:5] == plain.columns
            assert (out.count() > 0) == (frame is plain)


def test_words_split_at_ascii_white_space_only():
    from harvestpanel.llm.text import word_array

    texts = [" a b\tc ", None, "", "\x1c \r\n", "é"]
    words, bounds = word_array(pa.array(texts))
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [words.to_pylist()[a:b] for a, b in zip(bounds, bounds[1:])] == want


def test_texts_in_no_known_language_are_dropped(spark):
    draw = random.Random(8)
    rows_ = [(i, sentence(draw, lang, 60), lang if i % 3 else None, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    noise = "".join(draw.choice("qwxzjvpyhg7{}~^`") for _ in range(400))  # made-up noise with letters
    docs = spark.createDataFrame([*rows_, (999, noise, None, "x"), (998, "ba do", None, "x")], "doc_id long, text string, lang string, lettered string")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    want = {i: "bb" if i % 2 else "aa" for i in range(120)} | {998: "aa"}
    assert {r.doc_id: r.lang for r in kept.collect()} == want


def test_labelled_texts_are_chosen_before_they_are_read(spark):
    rows_ = [(i, f"text {i % 300}") for i in range(900)] + [(None, "x"), (900, None), (5, "text 5"), (5, "other")]
    docs = spark.createDataFrame(rows_, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(901)] + [(901, 1), (7, None), (5, 1)], "doc_id long, quality int")
    every = {(r.quality, r.text) for r in quality.labelled_texts(docs, labels).collect()}
    assert every == {(i % 2, f"text {i % 300}") for i in range(900)} | {(1, "other")}
    some = quality.labelled_texts(docs, labels, 50)
    assert 20 < some.where("quality = 0").count() < 90 and {tuple(r) for r in some.collect()} < every


def test_images_and_break_hints_stay_within_their_line():
    model = html.train(labelled_pages())
    page = "<html><body><article><p>One <img src=a> two, super<wbr>long<input></p><hr><p>Three</p></article></body></html>"
    assert html.main_text(page, model) == "One two, superlong\nThree"


def test_page_texts_of_odd_pages(spark, tmp_path):
    page = "<html><body><nav><a href=/>Home</a></nav><article><p>A long &amp; quiet\n evening.</p></article></body></html>"
    rows_ = [(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page), (None, "u", "<p"), (4, "u", "<p>x</p>" * 5000)]
    pages = spark.createDataFrame(rows_, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in html.page_texts(spark, str(tmp_path)).collect()]
    assert len(got) == 6 and got.count((1, "u", "A long & quiet evening.", 23)) == 2
    assert {(2, None, "", 0), (3, "u", "", 0)} <= set(got) and all(len(text) == n for *_, text, n in got)
    model = html.train(labelled_pages())
    assert html.extract_text(pages.limit(0), model).isEmpty()


def test_pipeline_keeps_columns_with_clashing_names(spark, docs):
    extra = "copy size target taken root group fingerprint lettered rest spans candidates id owner".split()
    odd = docs.select("doc_id", "text", "lang", "source", "n_chars", *[F.col("hits").alias(c) for c in extra])
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets):
        odd = stage(spark, odd, "")
        assert odd.columns == ["doc_id", "text", "lang", "source", "n_chars", *extra]
    mixed = corpus_pipeline.mix_sources(spark, odd, "")
    assert mixed.where("size <> 'h' or target <> 'h' or taken <> 'h' or root <> 'h'").isEmpty() and mixed.columns.count("copy") == 1


def test_words_before_tell_words_of_one_class_apart(spark):
    draw = random.Random(5)
    names = {"north": "kimora", "south": "delora"}  # one ending, so one class
    texts = [" ".join(f"{side} {names[side]}" for side in draw.choices(list(names), k=20)) for _ in range(300)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    tried = ["north kimora", "north delora", "south delora", "south kimora"]
    for tasks in (1, 7):
        scored = lm.score_texts(spark.createDataFrame([(t, t) for t in tried], "name string, text string"), training.repartition(tasks))
        got = {r.name: r.score for r in scored.collect()}
        assert got["north kimora"] > got["north delora"] + 0.5
        assert got["south delora"] > got["south kimora"] + 0.5


@pytest.mark.parametrize("weight", [None, -lm._MOST_WEIGHT, lm._MOST_WEIGHT])
def test_chances_of_classes_and_of_slots_add_up_to_one(spark, weight):
    texts = spark.createDataFrame([("ba do ki ba",), ("do do lu",), (None,), ("",)], "text string")
    model = lm.train(texts, lm.count_words(texts))
    if weight is not None:
        model.weights[:] = weight
    t = lm.tokens(pa.array(["ba do", None, "lu"]))
    for guess in lm._guesses(model, t):
        assert (guess.odds > 0).all()
        assert np.allclose((guess.odds / guess.odds.sum(1, keepdims=True)).sum(1), 1, atol=1e-5)


def test_draws_follow_the_odds():
    odds = np.zeros((20_000, lm.CLASSES), np.float32)
    odds[:, [3, 40, 63]] = 2, 6, 4
    points = np.random.default_rng(5).random((len(odds), 2), np.float32)
    for draw in lm._draw(odds, points, np.empty_like(odds)):
        share = np.bincount(draw, minlength=lm.CLASSES) / len(draw)
        assert np.allclose(share[[3, 40, 63]], [1 / 6, 1 / 2, 1 / 3], atol=0.02) and np.isclose(share[[3, 40, 63]].sum(), 1)


def test_model_grows_with_the_vocabulary(spark):
    sizes = []
    for n in (10, 5000):
        texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(n)),)], "text string")
        sizes.append(lm._frame(lm.count_words(texts)).rows)
    assert sizes[0] < sizes[1] <= lm.MOST_ROWS


def test_model_without_training_texts(spark):
    empty = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, "ba do"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(docs, empty).collect()}
    assert got[1].base_score == 0 and got[1].n_known == 0 and got[1].n_tokens == 3 and got[2].n_tokens == 1
    assert np.isfinite(got[1].score) and lm.score_texts(docs.limit(0), docs).count() == 0
