"""Packing of tokenized documents into training sequences of a fixed length.

Which document goes where depends on lengths alone, of which there are no more
than a sequence has tokens.  A histogram of the lengths is therefore enough to
plan the packing: patterns of a few lengths that fill a sequence exactly are
repeated as often as a non-negative least-squares fit to the histogram says, and
best fit packs what that leaves.  The plan is a short table of runs of equal
lengths, from which each piece of a document reads its place.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.llm.store import saved
from holdfast.llm.words import Tokens, blocks, tokenize

MOST_IN_PATTERN = 4  # documents of a pattern
BRANCHES = 3  # lengths that are tried for each further document of a pattern
FIT_STEPS = 200

# Words whose subwords a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Lower-case letters and then symbols, each of which a tokenizer takes as a whole.
_PLAIN = re.compile(r"([a-z]*)([!-&(-/:-@\[-`{-~]*)")


class Plan(NamedTuple):
    """Runs of pieces of equal length, in order of length and number.  Piece i of
    a run is in sequence first_sequence + i // per_sequence, behind `offset`
    tokens and the run's pieces before it in that sequence."""

    length: np.ndarray
    first_piece: np.ndarray  # number of the run's first piece among all of its length
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of falling lengths that add up to capacity, one per row, with 0
    in unused places.  For each length that a pattern may start with, the further
    ones are spread evenly over those that fit."""
    lengths = np.flatnonzero(present)
    begun, found = lengths[:, None], []
    for documents in range(2, MOST_IN_PATTERN + 1):
        rest = capacity - begun.sum(1)
        full = (rest > 0) & (rest <= begun[:, -1])
        full[full] = present[rest[full]]
        done = np.zeros((full.sum(), MOST_IN_PATTERN), np.int64)
        done[:, : documents - 1], done[:, documents - 1] = begun[full], rest[full]
        found.append(done)
        fitting = np.searchsorted(lengths, np.minimum(rest - 1, begun[:, -1]), "right")
        begun, fitting = begun[fitting > 0], fitting[fitting > 0]
        chosen = (fitting[:, None] * (np.arange(BRANCHES) + 0.5) / BRANCHES).astype(np.int64)
        begun = np.unique(np.column_stack([np.repeat(begun, BRANCHES, 0), lengths[chosen].ravel()]), axis=0)
    return np.concatenate(found)


def _repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: a non-negative least-squares fit of the
    histogram by multiplicative updates, rounded within what there is."""
    wanted = histogram.astype(np.float64)
    wanted[0] = 0
    uses = np.ones(len(patterns))
    aim = wanted[patterns].sum(1)
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(uses, patterns.shape[1]), len(wanted))
        made[0] = 0
        uses *= aim / np.maximum(made[patterns].sum(1), 1e-12)
    left, repeats = histogram.copy(), np.zeros(len(patterns), np.int64)
    for p in np.argsort(-uses, kind="stable").tolist():
        lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        repeats[p] = min(int(uses[p] + 0.5), int((left[lengths] // each).min()))
        left[lengths] -= repeats[p] * each
    return repeats


def plan_packing(histogram: np.ndarray) -> Plan:
    """Packs histogram[n] pieces of each length n into sequences of at most
    len(histogram) - 1 tokens."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, per_sequence: int, first_sequence: int, offset: int) -> None:
        runs.append((length, int(histogram[length] - left[length]), per_sequence, first_sequence, offset))
        left[length] -= count

    if left[capacity]:
        sequences = int(left[capacity])
        place(capacity, sequences, 1, 0, 0)
    patterns = _patterns(left > 0, capacity)
    for pattern, times in zip(patterns.tolist(), _repeats(patterns, left).tolist()):
        offset = 0
        for length in pattern if times else []:
            if length:
                place(length, times, 1, sequences, offset)
                offset += length
        sequences += times

    # Sequences with room, as (room, first, end) ranges; the tightest come first.
    opened: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(left)[::-1].tolist():
        at = bisect_left(opened, (length, 0, 0))
        while left[length]:
            if at < len(opened):
                room, first, end = opened.pop(at)
            else:
                room, first = capacity, sequences
                end = sequences = first + -(-int(left[length]) // (capacity // length))
            each = room // length
            filled = min(end - first, int(left[length]) // each)
            if filled:
                place(length, filled * each, each, first, capacity - room)
                insort(opened, (room - each * length, first, first + filled))
                at += 1
            first += filled
            if first < end and left[length]:
                rest = int(left[length])
                place(length, rest, rest, first, capacity - room)
                insort(opened, (room - rest * length, first, first + 1))
                first += 1
            if first < end:
                insort(opened, (room, first, end))
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return Plan(*table.T.copy(), sequences)


class _Subwords:
    """The subword ids of words, each of which is encoded once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.parts: dict[str, list[int]] = {"": []}
        self.hashes = np.empty(0, np.uint64)  # of the words, in order
        self.starts = self.counts = np.empty(0, np.int64)  # where each word's ids are
        self.ids = np.empty(0, np.uint32)

    def _part(self, part: str) -> list[int]:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = [token.id for token in self.model.tokenize(part)]
        return ids

    def _encode(self, words: list[str]) -> list[list[int]]:
        plain = [_PLAIN.fullmatch(word) for word in words]
        other = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [self._part(p[1]) + self._part(p[2]) if p else next(other).ids for p in plain]

    def of(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all tokens, one after the other, and how many each has."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        hashes, first, word = np.unique(tokens.hashes(), return_index=True, return_inverse=True)
        known = np.isin(hashes, self.hashes, assume_unique=True)
        data, first = tokens.data.tobytes(), first[~known]
        spans = zip(tokens.starts[first].tolist(), tokens.ends[first].tolist())
        encoded = self._encode([data[s:e].decode("utf-8", "replace") for s, e in spans])
        counts = np.array([len(ids) for ids in encoded], np.int64)
        order = np.argsort(merged := np.concatenate([self.hashes, hashes[~known]]))
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, np.array([i for ids in encoded for i in ids], np.uint32)])
        at = np.searchsorted(self.hashes, hashes)[word]
        counts = self.counts[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.ids[np.repeat(self.starts[at], counts) + within], counts


@lru_cache(maxsize=1)
def _subwords(tokenizer: str) -> _Subwords:
    return _Subwords(tokenizer)


def _numbers_within(values: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """The number of each value among its equals, counted on from `counted`."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + counted[ordered]
    counted += np.bincount(values, minlength=len(counted))
    return out


_PIECE = "piece int, start long, length long, ids binary, task int, number long"


def _cut(tokenizer: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces of each document, numbered within the task by length."""
        task, counted = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                tokens = tokenize(texts)
                flat, counts = _subwords(tokenizer).of(tokens)
                ends = np.append(0, np.cumsum(counts))[tokens.texts[1:]]
                flat = np.insert(flat, ends, end)
                sizes = np.diff(ends, prepend=0) + 1
                pieces = -(-sizes // capacity)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[document] - piece * capacity, capacity)
                edges = np.append(0, np.cumsum(length)) * 4
                ids = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(flat.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + document)),
                        pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), ids.cast(pa.binary()),
                        pa.array(np.full(len(length), task), pa.int32()), pa.array(_numbers_within(length, counted)),
                    ],
                    names=["document", "piece", "start", "length", "ids", "task", "number"],
                )

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int, capacity: int = 4096, text: str = "text", keep: list[str] | None = None,
    checksum: str | None = None,
) -> DataFrame:
    """Packs all documents into as few sequences of at most capacity tokens as it
    can.  One row per piece of a document: the columns in keep (all but the text
    unless given), piece (from 0), start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit numbers), sequence_id, and offset,
    the piece's place in its sequence.

    tokenizer is the JSON text of a tokenizer that ignores case and white space
    and separates letters from symbols.  Each document ends with the id `end`; a
    null or empty text is that id alone.  Only documents beyond capacity are cut,
    into full pieces and a rest.  The pieces of a sequence follow each other
    without gaps.  Repeated rows are packed each time, a new column replaces an
    older one of its name, and an empty table gives no rows.

    checksum names a further column, the CRC-32 of a piece's ids.  It is made
    before pieces are joined with their places, so a caller who selects it and not
    the ids keeps the ids out of that join's shuffle.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if keep is not None or c != text]
    columns = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(None).cast("boolean").alias("none"))
    rows = docs.select(columns.alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([rows.schema["document"], *T.StructType.fromDDL(_PIECE)])
    cut = rows.mapInArrow(_cut(tokenizer, end, capacity), schema)
    pieces = saved(cut.withColumn("checksum", F.crc32("ids")) if checksum else cut, "pieces")

    in_task = pieces.groupBy("length", "task").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in in_task.groupBy("length").agg(F.sum("count")).collect():  # at most capacity rows
        histogram[length] = count
    plan = plan_packing(histogram)
    runs = plan.length * (1 << 48) + plan.first_piece

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(runs, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1
        later, each = number.to_numpy() - plan.first_piece[run], plan.per_sequence[run]
        return pd.DataFrame({
            "sequence_id": plan.first_sequence[run] + later // each,
            "offset": plan.offset[run] + later % each * length.to_numpy(),
        })

    # A piece's number among all of its length: those of earlier tasks come first.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    new = ["piece", "start", "length", "ids", "place.sequence_id", "place.offset"]
    names = {c.split(".")[-1] for c in new} | {checksum}
    sums = [F.col("checksum").alias(checksum)] if checksum else []
    return placed.select(*[F.col(f"document.`{c}`") for c in kept if c not in names], *new, *sums)
