"""Exact Jaccard join of documents on word shingles.

Documents with equal sets are one node.  Two sets that are similar enough
share one of the first shingles of both in any common order, so only those are
indexed.  The order is by hashed document counts, so that shingles which many
documents hold come last.  An index
list is cut into blocks by set size, and a set skips the blocks and positions
from which the overlap can't be reached.

Links are found in two steps.  First each set is compared with the set that
leads most of its lists, so that a large group of near copies becomes one
component without comparing all its pairs.  A set takes over the links of the
sets it is connected with; only pairs whose components still differ are
compared in the second step.

Texts are large, so they are read for likely pairs only.  A sketch of each set
rules out most others, and never one that is similar enough.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.ids import rows_near_ids
from holdfast.llm.store import saved
from holdfast.llm.words import blocks, mix, shingles, tokenize

# Hashed counters that order the shingles, and how they are dealt out.
COUNTERS = 1 << 20
_SLICE = 1 << 14


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.  A text with fewer words than
    width is one shingle; one without words has none."""
    for _, part in blocks(texts):
        tokens = tokenize(part)
        words = tokens.hashes()
        runs = shingles(words, width)
        for s, e in zip(tokens.texts[:-1], tokens.texts[1:]):
            if e - s >= width:
                yield np.unique(runs[s : e - width + 1])
            else:
                yield shingles(words[s:e], int(e - s)) if e > s else np.empty(0, np.uint64)


def _set_id(found: np.ndarray) -> int:
    """A 63-bit number of a set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(found + np.uint64(len(found))))], np.uint64))[0] >> np.uint64(1))


def sketch(found: np.ndarray) -> bytes:
    """For each of some hash places, whether an odd number of the set's shingles
    is there.  There are as many places as shingles at least."""
    places = 1 << max(6, (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least are in only one of two sets, by their sketches."""
    x, y = sorted((np.frombuffer(s, np.uint8) for s in (a, b)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _summed(df: DataFrame, values: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """COUNTERS counts of hash values, saturated at 65535 a partition and added up by slices."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for found in values(batch):
                np.add.at(total, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        if total.any():
            small = np.minimum(total, 65535).astype(np.uint16).reshape(-1, _SLICE)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(small))), pa.array([x.tobytes() for x in small])], names=["slice", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint16).astype(np.int64) for x in rows.column("counts").to_pylist())
        return pa.table({"slice": rows.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "slice long, counts binary"
    out = np.zeros((COUNTERS // _SLICE, _SLICE), np.int64)
    for row in df.mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect():
        out[row.slice] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes allow the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that can reach the similarity by their sketches."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist()
            sketches = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b"))
            keep = [least_difference(x, y) * (100 + percent) <= n * (100 - percent) for n, x, y in zip(sizes, *sketches)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(likely, "a long, b long")


def _set_texts(rows: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """One text for each set that the pairs name.  A filter of the sets' smallest
    ids finds the rows, so that other texts are neither moved nor, but for a few,
    hashed again; as an id may have several texts, each row's set is checked."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = saved(named.join(sets, "set").select("set", F.coalesce("least", F.lit(0)).alias("key")), "compared-sets")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [_set_id(found) if len(found) else None for found in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), batch.column("text")], names=["set", "text"])

    texts = rows_near_ids(rows, wanted.select(F.col("key").alias("id")), "id").select("text").mapInArrow(number, "set long, text string")
    return saved(texts.join(wanted.select("set"), "set", "left_semi").dropDuplicates(["set"]), "set-texts")


def _compared(pairs: DataFrame, rows: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that reach the similarity."""
    pairs = saved(_likely(pairs, sets, percent), "set-pairs")
    texts = _set_texts(rows, sets, pairs, width)
    both = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*(shingle_sets(batch.column(c), width) for c in ("text_a", "text_b"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared * 100 >= (len(x) + len(y) - shared) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def similar_documents(
    documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85,
) -> DataFrame:
    """The documents with `n_shingles`, the size of their set of `width`-word
    shingles, and `component_id`, the smallest id that links lead to.

    Words are split at white space, with A-Z in lower case.  Two documents link
    when their sets' Jaccard similarity is at least percent / 100.  Null and
    empty texts have no shingles and link with nothing; repeated rows link with
    each other, and a null id is never a component's smallest.
    """
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = _summed(rows, lambda batch: shingle_sets(batch.column("text"), width))
    frequency = rows.sparkSession.sparkContext.broadcast(counts)  # a fixed number of counters

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"id": batch.column("id"), "n": [], "set": [], "sketch": [], "first": []}
            for found in shingle_sets(batch.column("text"), width):
                n = len(found)
                order = found[np.argsort(frequency.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")]
                out["n"].append(n)
                out["set"].append(_set_id(found) if n else None)
                out["sketch"].append(sketch(found) if n else None)
                out["first"].append(order[: n - -(-n * percent // 100) + 1].view(np.int64) if n else [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(v, k) if isinstance(v, list) else v for v, k in zip(out.values(), kinds)], names=list(out))

    indexed = saved(rows.mapInArrow(index, "id long, n long, set long, sketch binary, first array<long>"), "shingle-index")
    sets = indexed.where("n > 0").groupBy("set").agg(F.min("id").alias("least"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = saved(sets, "shingle-sets")

    # Lists that only one set is in can't link anything.
    entries = indexed.select("set", "n", F.size("first").alias("indexed"), F.posexplode("first").alias("at", "shingle"))
    lists = entries.groupBy("shingle").agg(F.min("set").alias("least"), F.max("set").alias("last")).where("least != last").select("shingle")
    entries = saved(entries.join(lists, "shingle").distinct(), "shingle-lists")

    # An original shares all its shingles with its copies, while each copy has
    # some of its own.  So the set that shares most of those it is indexed by leads.
    shares = entries.groupBy("set").agg((F.count("*") / F.first("indexed")).alias("share"))
    leaders = entries.join(shares, "set").groupBy("shingle").agg(F.max_by("set", F.struct("share", "set")).alias("leader"))
    leads = entries.join(leaders, "shingle").where("set != leader")
    leads = leads.groupBy("set", "n", "leader").count()
    # A leader of few of its lists is hardly alike; the second step finds it if it is.
    leads = leads.where(F.col("count") * 400 >= F.col("n") * (100 - percent)).groupBy("set").agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
    links = saved(_compared(leads.select(F.col("set").alias("a"), "b"), rows, sets, width, percent), "set-links")
    groups = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    entries = entries.drop("indexed").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    mixed = entries.groupBy("shingle").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one != other")
    size_block = F.floor(F.log("n") / float(np.log(100 / percent)))
    open_ = saved(entries.join(mixed.select("shingle"), "shingle", "left_semi").withColumn("block", size_block), "open-lists")
    probes = open_.select(
        "shingle", F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("block"),
        F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("group").alias("group_a"),
    )
    needed = F.ceil((F.col("n") + F.col("n_a")) * percent / (100.0 + percent) - 1e-6)
    reachable = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a")) >= needed
    larger = (F.col("n_a") < F.col("n")) | (F.col("n_a") == F.col("n")) & (F.col("a") < F.col("set"))
    pairs = probes.join(open_, ["shingle", "block"]).where(larger & (F.col("group_a") != F.col("group")) & _alike(F.col("n"), F.col("n_a"), percent) & reachable)
    more = _compared(pairs.select("a", F.col("set").alias("b")).distinct(), rows, sets, width, percent)

    links = saved(links.unionByName(more), "all-links")
    groups = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    grouped = sets.select("set", "least").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    found = indexed.select("id", "n", "set").join(grouped.select("set", "group").join(smallest, "group"), "set", "left")
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """The documents without near copies: of each group that similar_documents
    finds, the one with the smallest id.  Documents without shingles stay, and
    repeated rows stay once."""
    groups = similar_documents(documents, id, text, width, percent)
    first = groups.where(F.col("component_id").eqNullSafe(F.col(id))).select(F.col(id).alias("_kept"))
    kept = documents.join(first, documents[id].eqNullSafe(first["_kept"]), "left_semi")
    return kept.dropDuplicates([id, text])
