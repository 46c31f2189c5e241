"""Each corpus operator on small made-up rows, against brute force, exact round
trips or held-out texts.  The odd rows hold nulls, empty texts and repeats."""

import itertools
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import attention, lm_score, mixing, passages, similarity, toxicity
from holdfast.llm.components import connected_components
from holdfast.llm.decontamination import benchmark_overlaps, parts_of, seeds_of, without_benchmark
from holdfast.llm.ids import rows_near_ids
from holdfast.llm.language import identify_language, learn_profiles
from holdfast.llm.lm_score import learn_language, score_language
from holdfast.llm.passages import repeated_passages, without_repeated_passages
from holdfast.llm.quality import score_quality, train_quality
from holdfast.llm.similarity import one_of_each_group, similar_documents
from holdfast.llm.topk import search_top_k
from holdfast.llm.warc import read_archives, write_archives
from holdfast.llm.words import shingles, tokenize

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed, stems="abcdefgh"):
    """Made-up words, few of which repeat."""
    draw = random.Random(seed)
    return " ".join(draw.choice(stems) + "".join(draw.choices("aeiourstln", k=6)) for _ in range(n))


def table(spark, texts, lang="xx"):
    rows = [(i, t, lang, f"s{(i or 0) % 2}", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


ODD = [(900, None), (901, ""), (None, prose(30, 77)), (902, " \t\n"), (903, "one"), (903, "one")]


def test_tokens_are_white_space_words_in_lower_case():
    texts = ["One two,  three", "", "two, ONE", "ONE"]
    tokens = tokenize(pa.array(texts, pa.large_string()))
    h = tokens.hashes()
    assert np.diff(tokens.texts).tolist() == [len(t.split()) for t in texts]
    assert h[0] == h[4] == h[5] and h[1] == h[3] and len(set(h.tolist())) == 3
    assert len(shingles(h[:2], 4)) == 0


def test_quality_separates_marked_texts_and_replaces_a_clashing_column(spark):
    texts = [(i, prose(40, i) if i % 2 else prose(40, i).replace(" ", " ### ")) for i in range(200)]
    docs, labels = table(spark, texts + ODD), spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None), (3, 1)], "doc_id long, quality int")
    weights = train_quality(docs, labels)
    rows = score_quality(docs.withColumn("score", F.lit("old")), weights).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.7) == (r.doc_id % 2 == 1) for r in rows if r.doc_id is not None and 100 <= r.doc_id < 200)
    assert not train_quality(docs.limit(0), labels.limit(0)).any()


def test_nearest_examples_equal_all_cosines():
    draw = np.random.default_rng(1)
    terms = np.sort(draw.integers(1, 2**60, 40).astype(np.uint64))
    examples = [(i, float(i % 2), 1.0, draw.choice(terms, 6)) for i in range(150)]
    index = toxicity.build_index(terms, draw.random(40) + 1, examples)
    dense = np.zeros((len(index.ids), 40))
    for e, (found, weights) in enumerate(index.vectors):
        dense[e, found] = weights
    for _ in range(30):
        found, weights = toxicity._vector(draw.choice(terms, 5), terms, index.idf)
        cosines = dense[:, found] @ weights
        near, values = toxicity.nearest(index, found, weights, 7)
        assert np.allclose(values, np.sort(cosines)[::-1][:7]) and np.allclose(cosines[near], values)


def test_toxicity_finds_held_out_texts_with_evidence(spark):
    # "vilewort" stands for a toxic word.
    texts = [(i, prose(30, i) + (" vilewort" if i % 4 == 0 else "")) for i in range(240)]
    docs, labels = table(spark, texts + ODD), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    index = toxicity.learn_examples(docs, labels, docs)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect() if r.doc_id is not None}
    assert all((rows[i].score >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    assert all(e % 4 == 0 for e in rows[160].nearest_examples) and rows[900].nearest_examples == []
    kept = toxicity.without_toxic(docs, index)
    assert kept.columns == docs.columns and kept.count() == 180 + len(ODD)
    empty = toxicity.learn_examples(docs.limit(0), labels.limit(0), docs.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("score = 0.5").count() == len(texts) + len(ODD)


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "abcd", "bb": "wxyz"}
    texts = [(i, prose(20, i, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame([(*t, "s", 0) for t in texts], DOCS).union(table(spark, [*ODD, (904, "12 + 3")], None))
    profiles = learn_profiles(docs.where("doc_id < 20"))
    rows = identify_language(docs, profiles).collect()
    assert all(r.lang_pred == r.lang for r in rows if r.lang)
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if r.doc_id in (900, 901, 902, 904))
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}


def test_top_k_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-3, 4, 3).astype(float) / 2 for i in range(120)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(200, None), (201, [1.0, None, 1.0]), (202, [float("nan")] * 3), (203, [float("inf")] * 3), (None, [1.0] * 3), (204, [9.0]), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in search_top_k(df, F.col("vec_id") % 10 == 0, k=5, least_shards=20).collect())
    scaled = {i: np.floor(v * 1024).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 120, 10):
        others = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)]
    assert got == expected
    assert search_top_k(df.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://a/{i}\n", f"<p>{prose(60, i % 30)}é</p>") for i in range(60)] + [(70, None, None), (71, "u", ""), (None, "u", "x"), (5, "http://a/5\n", f"<p>{prose(60, 5)}é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = read_archives(write_archives(df, archive_bytes=8000)).collect()
    assert len(rows) == len(pages)
    responses = {r.payload_digest: r for r in rows if r.record_type == "response"}
    content = {i: (h or "").encode() for i, _, h in pages}
    for r in rows:
        first = responses[r.payload_digest]
        assert bytes(first.payload) == content[r.page_id] and r.payload_bytes == len(content[r.page_id])
        assert r.record_type == "response" or r.refers_to == first.page_id == min(i for i, c in content.items() if i is not None and c == content[r.page_id])
    large = read_archives(write_archives(df, least_revisit_bytes=10**6), payloads=False)
    assert large.where("record_type = 'revisit'").count() == 0
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for i in range(60):
        words = prose(60, i % 12).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(60)] = "changed"
        texts.append((i, " ".join(words)))
    texts += [(60, "a b"), (61, "A  b"), (62, "b a")]
    docs = table(spark, texts + ODD)
    sets = {i: (lambda w: {tuple(w[j : j + 4]) for j in range(len(w) - 3)} or ({tuple(w)} if w else set()))(t.lower().split()) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for i, j in itertools.combinations(sets, 2):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {i: (rows[i].n_shingles, rows[i].component_id) for i in sets} == {i: (len(sets[i]), group[i]) for i in sets}
    assert rows[900].n_shingles == 0 and rows[900].component_id == 900 and rows[901].component_id == 901
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([-1, 900, 901, 902, 903, *set(group.values())])
    assert similar_documents(docs.limit(0)).count() == 0


def test_rows_are_found_by_their_ids(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in [*range(-500, 500), 7, None]], "id long, text string")
    asked = spark.createDataFrame([(-3,), (7,), (7,), (499,), (10**12,)], "id long")
    assert sorted(r.text for r in rows_near_ids(rows, asked, "id").collect()) == ["-3", "499", "7", "7"]
    nulls = rows_near_ids(rows, spark.createDataFrame([(None,)], "id long"), "id").collect()
    assert sorted(str(r.id) for r in nulls) == ["0", "None"]
    assert rows_near_ids(rows, asked.limit(0), "id").count() == 0


def test_only_texts_that_can_be_similar_are_compared(spark, monkeypatch):
    common = prose(30, 1)  # enough for shared index entries, too little for a link
    texts = [(i, f"{common} {prose(20, i + 10)}") for i in range(20)] + [(20, f"{common} {prose(20, 10)} more")]
    written, save = {}, similarity.saved

    def spy(df, name):
        out = save(df, name)
        written[name] = written.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(similarity, "saved", spy)
    rows = similar_documents(table(spark, texts)).collect()
    assert sorted(r.component_id for r in rows) == [0, *range(20)]
    assert written["set-texts"] == 2


def test_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(8)
    for n in (1, 3, 64, 65, 400, 3000):
        x = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        y = np.append(x[n // 10 :], draw.integers(0, 2**63, n // 7).astype(np.uint64))
        other = draw.integers(0, 2**63, 2 * n).astype(np.uint64)
        assert similarity.least_difference(similarity.sketch(x), similarity.sketch(y)) <= len(np.setxor1d(x, y))
        assert similarity.least_difference(similarity.sketch(x), similarity.sketch(other)) <= 3 * n
        assert n < 64 or similarity.least_difference(similarity.sketch(x), similarity.sketch(other)) > n // 3


def test_the_corpus_keeps_one_of_texts_that_share_most_runs_of_five_words(spark):
    words = prose(50, 8).split()
    changed = [*words[:25], "other", *words[26:]]  # shares 41 of 51 runs of five words, 43 of 51 of four
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, prose(50, 9))])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: 0 for i in range(1, 31)} | {50: 40}


def test_chains_split_at_long_gaps():
    near = [(i * 10, 5 + i * 10) for i in range(4)]
    far = [(500 + i * 10, 700 + i * 10) for i in range(3)]
    assert sorted(passages.chains(near + far + [(15, 900)])) == [(0, 38, 5, 43), (500, 528, 700, 728)]


def test_repeated_passages_with_changed_words_are_found_and_cut(spark):
    shared = prose(60, 99).split()
    changed, shorter = shared.copy(), shared[:20] + shared[22:]
    changed[30] = "other"
    texts = [(1, f"{prose(50, 1)} {' '.join(shared)} {prose(50, 2)}"), (2, f"{prose(30, 3)} {' '.join(changed)} {prose(9, 4)}"), (3, f"{' '.join(shorter)} {prose(70, 5)}"), (4, prose(200, 6)), (5, " ".join(shared))]
    docs = table(spark, texts + ODD)
    found = {r.doc_id: (r.source_id, r.first_word, r.n_words) for r in repeated_passages(docs).collect()}
    assert found == {2: (1, 30, 60), 3: (1, 0, 58), 5: (1, 0, 60)}
    rows = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert rows[2].text == f"{prose(30, 3)} {prose(9, 4)}" and rows[2].n_chars == len(rows[2].text)
    assert 5 not in rows and rows[1].text == texts[0][1] and rows[4].text == texts[3][1] and 900 in rows and 901 in rows


def test_exact_passages_are_found_whose_parts_stand_in_earlier_documents(spark):
    shared = prose(50, 98).split()
    parts = [shared[:25], shared[25:], shared, shared, ["no"] * 60, ["no"] * 70]
    texts = [(i, " ".join([*prose(30, i + 80).split(), *words, *prose(30, i + 90).split()])) for i, words in enumerate(parts)]
    found = {(r.doc_id, r.source_id, r.first_word, r.n_words, r.passage) for r in repeated_passages(table(spark, texts + ODD)).collect()}
    assert found == {(3, 2, 30, 50, " ".join(shared)), (5, 4, 30, 70, " ".join(parts[5]))}


def test_texts_that_share_no_passage_are_not_moved(spark, monkeypatch):
    found = []

    def spy(rows, ids, id):
        found.append(rows_near_ids(rows, ids, id))
        return found[-1]

    monkeypatch.setattr(passages, "rows_near_ids", spy)
    shared = prose(60, 97)
    texts = [(i, prose(60, i + 300)) for i in range(30)] + [(30, f"{shared} {prose(9, 1)}"), (31, f"{prose(9, 2)} {shared}")]
    assert [(r.doc_id, r.source_id) for r in repeated_passages(table(spark, texts)).collect()] == [(31, 30)]
    assert [rows.count() for rows in found] == [2, 2, 0]


def test_benchmark_copies_with_changed_words_are_found(spark):
    item = prose(30, 50)
    changed = item.split()
    changed[7] = changed[16] = "other"
    texts = [(1, f"{prose(20, 1)} {item.upper()}! {prose(20, 2)}"), (2, f"{prose(5, 3)} {' '.join(changed)}"), (3, prose(80, 4)), (4, " ".join(item.split()[:9]))]
    docs, benchmark = table(spark, texts + ODD), spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "a b")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()) == [(1, 7), (2, 7)]
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) + len(ODD) - 2


def test_short_benchmark_excerpts_inside_other_text_are_found(spark):
    item = prose(60, 51).split()
    changed = [*item[20:28], "other", *item[29:36]]
    excerpts = [item[20:33], item[20:35], changed, item[20:32]]
    texts = [(i, " ".join([*prose(30, i + 60).split(), *words, *prose(30, i + 70).split()])) for i, words in enumerate(excerpts)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.equal_words) for r in benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {0: (30, 13), 1: (30, 15), 2: (30, 15)}


def test_a_benchmark_too_large_to_broadcast_gives_the_same_overlaps(spark):
    items = [prose(30, 50 + i) for i in range(4)]
    texts = [(i, f"{prose(20, i)} {items[i % 4]} {prose(20, i + 7)} {items[(i + 1) % 3]}") for i in range(12)]
    texts += [texts[3], (None, items[1]), (None, items[2]), (5, items[3])]
    benchmark = spark.createDataFrame([*enumerate(items), (8, items[0]), (8, items[0]), (None, items[2])], "item_id long, text string")
    found = [sorted(map(str, benchmark_overlaps(table(spark, texts + ODD), benchmark, broadcast_seeds=n).collect())) for n in (0, 10**6)]
    assert found[0] == found[1] and len(found[0]) == len(set(found[0])) > 24


def test_no_seed_or_part_carries_a_long_text(spark):
    texts = spark.createDataFrame([(1, prose(5000, 1)), (2, prose(9, 2)), (3, prose(10, 3))], "id long, text string")
    parts = parts_of(texts, "text", ["id"], 20)
    assert max(len(r.words) for r in parts.collect()) < 300
    seeds = seeds_of(parts, ["id", "first"], "at")
    assert seeds.columns == ["id", "first", "at", "seed"]
    places = sorted((r.id, r.first + r["at"]) for r in seeds.collect())
    assert places == sorted([*((1, i) for i in range(4991)), (3, 0)] * 3)


def test_budgets_go_to_siblings_before_ancestors():
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    budgets = mixing.plan_budgets(supply, {("a",): 1, ("b",): 1}, 400, 2)
    assert budgets == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}
    budgets = mixing.plan_budgets({("a", "x"): 10, ("b", "x"): 1000}, {("a",): 3}, 400, 2)
    assert budgets == {("a", "x"): 20, ("b", "x"): 380}


def test_mix_reaches_its_weights(spark):
    docs = table(spark, [(i, prose(10, i)) for i in range(400)] + ODD)
    mixed = mixing.mix_sources(docs, ["source"], {("s0",): 3, ("s1",): 1}, total_tokens=4000)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert 2980 <= tokens["s0"] <= 3000 and 980 <= tokens["s1"] <= 1000
    assert mixed.where("source = 's0'").groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert mixing.mix_sources(docs.limit(0), ["source"], {}).count() == 0


def test_attention_gradients_and_windows():
    draw = np.random.default_rng(4)
    model = {n: v.astype(np.float64) for n, v in attention.new_model().items()}
    rows = draw.integers(0, attention.IDS + 1, (3, attention.CONTEXT + 1))
    every = np.ones((3, attention.CONTEXT), bool)

    def loss():
        return -attention.log_probabilities(model, rows[:, :-1], rows[:, 1:], every).mean()

    gradients = attention._gradients(model, rows[:, :-1], rows[:, 1:])
    for name, at in [("query", (rows[0, 3], 1)), ("key", (rows[0, 3], 2)), ("value", (rows[1, 5], 0)), ("direct", (rows[2, 1], 4)), ("lag", (2,)), ("classes", (1, 2)), ("place_bias", (rows[0, 2] // 32 % 32, 1))]:
        model[name][at] += 1e-4
        more = loss()
        model[name][at] -= 2e-4
        assert (more - loss()) / 2e-4 == pytest.approx(gradients[name][at], abs=1e-5)
        model[name][at] += 1e-4
    at, scored = attention.windows_of(np.array([0, 1, 90]), np.array([1, 90, 200]))
    assert sorted(at[scored].tolist()) == list(range(200))


def test_windows_that_score_their_last_places_compute_no_others(monkeypatch):
    draw, sizes, attend = np.random.default_rng(6), [], attention._attend
    ids = draw.integers(0, attention.IDS + 1, (5, attention.CONTEXT + 1))
    last = np.tile(np.arange(attention.CONTEXT) >= attention.CONTEXT - attention.STEP, (5, 1))
    monkeypatch.setattr(attention, "_attend", lambda *a: (found := attend(*a), sizes.append(found[1].shape[1]))[0])
    every, some = (attention.log_probabilities(attention.new_model(), ids[:, :-1], ids[:, 1:], s) for s in (last | True, last))
    assert sizes == [attention.CONTEXT, attention.STEP]
    assert np.allclose(every.reshape(5, -1)[last], some.ravel(), atol=1e-5)


def test_training_windows_predict_every_id_once():
    lengths = [2, 3, 33, 34, 65, 500]
    flat, edges = np.arange(sum(lengths)), np.append(0, np.cumsum(lengths))
    windows, row, _ = lm_score._training_windows(flat, edges)
    targets = windows[:, 1:]
    assert sorted(targets[targets >= 0].tolist()) == sorted(set(flat.tolist()) - set(edges.tolist()))
    assert np.bincount(row).tolist() == [1, 1, 1, 2, 2, 16]
    model = attention.new_model()
    short = np.array([[5, 9, 7]])
    filled = np.append(np.tile(short, (3, 1)), np.full((3, attention.CONTEXT - 2), -1), axis=1)
    trained = attention.train(model, filled, 50, 0.01)
    ids, targets = (np.maximum(part, 0) for part in (filled[:1, :-1], filled[:1, 1:]))
    old, new = (attention.log_probabilities(m, ids, targets, filled[:1, 1:] >= 0).sum() for m in (model, trained))
    assert new > old + 5


def test_compressed_runs_hold_every_training_window():
    lengths = [2, 3, 33, 34, 2049, 2050, 9000]
    flat, edges = np.random.default_rng(8).integers(0, attention.IDS + 1, sum(lengths)), np.append(0, np.cumsum(lengths))
    runs = list(lm_score._runs(flat, edges))
    assert [r[:3] for r in runs[:7]] == [(0, 0, 2), (1, 0, 3), (2, 0, 33), (3, 0, 34), (4, 0, 2049), (5, 0, 2049), (5, 1, 2)]
    found = lm_score._windows_of_runs([r[2] for r in runs], [r[3] for r in runs])
    assert sorted(found.tolist()) == sorted(lm_score._training_windows(flat, edges)[0].tolist())


def test_language_is_learnt_from_short_texts(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    docs = table(spark, [(i, "the cat sat on my mat") for i in range(40)] + [(50, "mat my on sat cat the")])
    rows = {r.doc_id: r.score for r in score_language(docs, learn_language(docs.where("doc_id < 40"), ranks)).collect()}
    assert rows[0] > rows[50] + 2


def test_likelihoods_count_every_word(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    docs = table(spark, [(i, "the cat sat on the mat " * 20 + prose(5, i)) for i in range(60)] + ODD)
    rows = score_language(docs, learn_language(docs.where("doc_id < 50"), ranks)).collect()
    words = {i: re.findall(r"\S+", t or "") for i, t in [(r.doc_id, r.text) for r in docs.collect()]}
    total = sum(len(words[i]) + 1 for i in range(50))
    assert len(rows) == 60 + len(ODD)
    assert all(r.n_tokens == len(words[r.doc_id]) + 1 and r.train_tokens == total and r.score < 0 for r in rows)
    assert all(r.n_known == 121 for r in rows if r.doc_id is not None and 50 <= r.doc_id < 60)
    assert {r.n_known for r in score_language(docs, learn_language(docs.limit(0), ranks)).collect()} == {0}
