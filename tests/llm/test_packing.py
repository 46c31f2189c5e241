"""Packing of made-up texts, against direct encoding and the least number of
sequences."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm.jobs import packed_sequences
from holdfast.llm.packing import pack_documents, plan_packing

END = 1


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def made_up_text(draw, words):
    parts = ["hold", "Musik", "don't", "café,", "x2'S", "—…?", "&&'s", "<|endoftext|>", "naïve!", "ΟΔΟΣ.", "ét", "wait..."]
    return " ".join(draw.choice(parts) + draw.choice("abc\n ") for _ in range(words))


def placed_without_gaps(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer):
    draw = random.Random(3)
    texts = [(i, made_up_text(draw, draw.choice([1, 5, 40, 300])), "old") for i in range(80)]
    texts += [(900, None, "old"), (901, "", "old"), (None, "one", "old"), (902, "twice", "old"), (902, "twice", "old"), (903, "long word " * 40_000, "old")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, offset string")
    rows = pack_documents(docs.repartition(5), tokenizer, END, capacity=64).collect()
    assert rows[0].__fields__ == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    expected = []
    for doc_id, text, _ in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, END]
        expected += [(doc_id, at // 64, at, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64)]
    got = [(r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.length == len(r.ids) // 4 for r in rows)
    sequences = placed_without_gaps(rows, 64)
    assert sequences <= -(-sum(r.length for r in rows) // 64) + 1


def test_no_documents_and_no_columns_to_keep(spark, tokenizer):
    docs = spark.createDataFrame([("a",), (None,)], "text string")
    assert sorted(r.length for r in pack_documents(docs, tokenizer, END).collect()) == [1, 2]
    assert pack_documents(docs.limit(0), tokenizer, END).count() == 0


def test_checksums_are_those_of_the_ids(spark, tokenizer):
    texts = [(1, None, "old"), (2, "", "old"), (None, "one", "old"), (3, "twice", "old"), (3, "twice", "old"), (4, "long word " * 90, "old")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, sum string")
    rows = pack_documents(docs.repartition(3), tokenizer, END, capacity=64, checksum="sum").collect()
    assert rows[0].__fields__ == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "sum"]
    assert len(rows) == 5 + -(-181 // 64) and all(r["sum"] == zlib.crc32(r.ids) for r in rows)


def test_sequences_are_listed_without_shuffling_ids(spark, tmp_path, capsys):
    texts = [(1, "one two"), (2, None), (None, "three"), (2, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_sequences(spark, str(tmp_path))
    found.explain()
    plan = capsys.readouterr().out
    assert "sequence_id#" in plan and "ids#" not in plan
    assert sorted(r.length for r in found.collect()) == [1, 1, 2, 3]


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once_in_few_sequences(seed):
    draw = np.random.default_rng(seed)
    capacity = int(draw.choice([7, 50, 400]))
    lengths = np.minimum(draw.geometric(3 / capacity, int(draw.choice([1, 30, 5000]))), capacity)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = plan_packing(histogram)
    used = [[] for _ in range(plan.sequences)]
    for length in np.flatnonzero(histogram).tolist():
        runs = np.flatnonzero(plan.length == length)
        for piece in range(histogram[length]):
            run = runs[np.searchsorted(plan.first_piece[runs], piece, "right") - 1]
            later = piece - plan.first_piece[run]
            offset = plan.offset[run] + later % plan.per_sequence[run] * length
            used[plan.first_sequence[run] + later // plan.per_sequence[run]].append((offset, length))
    for pieces in used:
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert plan.sequences <= 1.02 * lengths.sum() / capacity + 1


def test_plan_depends_on_lengths_alone_not_on_their_number():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 61, 3000), minlength=101)
    small, large = plan_packing(histogram), plan_packing(histogram * 1_000_000)
    assert len(large.length) < 3 * len(small.length)
    assert large.sequences <= 1.001 * 1_000_000 * (histogram * np.arange(101)).sum() / 100
