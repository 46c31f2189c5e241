"""Spelling variants among made-up words, against a comparison of all pairs."""

import collections
import random
import re

from holdfast.llm.spelling import _near_words, spelling_variants


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, ratio=5):
    counts = collections.Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in word)] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[v], v) for v in n if one_edit_apart(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    stems = ["warten", "warteschlange", "Überweisung", "ÜBERWEISUNG", "contact", "kontakt"]
    words = []
    for stem in stems:
        # Made-up misspellings, each rarer than the word it comes from.
        for times in (2000, 300, 40, 7):
            words += [stem] * times
            at = draw.randrange(len(stem))
            stem = stem[:at] + draw.choice(["", "é", "q", stem[at] * 2]) + stem[at + 1 :]
    words += ["".join(draw.choices("abé", k=6)) for _ in range(6000)]
    draw.shuffle(words)
    texts = [draw.choice([" ", ", ", "\n", "9"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", " ".join(["abbabb"] * 20_000), "short x"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(6)
    want = expected(texts)
    rows = spelling_variants(docs).collect()
    assert rows[0].__fields__ == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert sum(r.form is not None and r.root != r.form for r in rows) > 3


def test_texts_without_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0


def test_no_vocabulary_is_broadcast(spark, capsys):
    docs = spark.createDataFrame([("wartenn " * 9 + "warten " * 50,)], "text string")
    words = spark.createDataFrame([("warten", 50), ("wartenn", 9)], "word string, n long")
    for found in (spelling_variants(docs), _near_words(words, 6)):
        assert found.count() == 2
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
