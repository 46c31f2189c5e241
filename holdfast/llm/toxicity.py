"""Toxicity scores from the nearest labelled examples.

Terms are words and their first letters, so that inflected forms share terms.
The terms that tell toxic from clean examples form the vocabulary; their
document frequencies are counted over all documents.  A text's TF-IDF vector
is compared with the labelled examples through an inverted index in blocks:
the largest weight of each term in a block bounds the cosine of all its
examples, so that blocks which cannot hold one of the nearest examples are
skipped without changing the result.  The nearest examples vote by their
distance, and the votes are calibrated on the examples.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import with_text_columns
from holdfast.llm.words import LETTERS, blocks, tokenize

STEM_BYTES = (4, 5, 6)
BLOCK = 32
TOGETHER = 8  # blocks whose lists are read at once


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The term hashes of each text, one array a text, with repeats."""
    for _, part in blocks(texts):
        tokens = tokenize(pc.utf8_lower(part), LETTERS)
        words = tokens.hashes()
        long = [(tokens.ends - tokens.starts) > n for n in STEM_BYTES]
        stems = [tokens.hashes(n) for n in STEM_BYTES]
        for s, e in zip(tokens.texts[:-1], tokens.texts[1:]):
            yield np.concatenate([words[s:e], *[h[s:e][l[s:e]] for h, l in zip(stems, long)]])


class ExampleIndex(NamedTuple):
    """An inverted index over unit vectors of labelled examples."""

    terms: np.ndarray  # sorted term hashes
    idf: np.ndarray
    starts: np.ndarray  # postings of term t in block b: starts[t, b]:starts[t, b + 1]
    examples: np.ndarray
    weights: np.ndarray
    largest: np.ndarray  # largest weight of each term in each block
    ids: np.ndarray
    votes: np.ndarray  # documents that each example stands for
    toxic: np.ndarray
    vectors: list[tuple[np.ndarray, np.ndarray]]  # each example's term numbers and weights
    curve: tuple[float, float] = (0.0, 0.0)  # log odds without evidence, and for each unit of it


def _vector(terms: np.ndarray, known: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known terms in a text, and their weights at unit length."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    found, counts = np.unique(at[known[at] == terms], return_counts=True)
    weights = (1 + np.log(counts)) * idf[found]
    return found, weights / max(1e-12, float(np.sqrt(weights @ weights)))


def nearest(index: ExampleIndex, found: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k examples with the highest positive cosine, and the cosines; ties go
    to the earlier example."""
    bounds = weights @ index.largest[found]
    blocks = np.argsort(-bounds, kind="stable")
    blocks = blocks[: np.count_nonzero(bounds > 0)]
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    for first in range(0, len(blocks), TOGETHER):
        some = blocks[first : first + TOGETHER]
        if len(best) == k and bounds[some[0]] < best[-1] - 1e-9:
            break
        starts = index.starts[found[:, None], some].ravel()
        sizes = index.starts[found[:, None], some + 1].ravel() - starts
        ends = sizes.cumsum()
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        rows = np.repeat(np.tile(np.arange(len(some)) * BLOCK - some * BLOCK, len(found)), sizes) + index.examples[at]
        scores = np.bincount(rows, np.repeat(np.repeat(weights, len(some)), sizes) * index.weights[at], len(some) * BLOCK)
        hit = np.flatnonzero(scores)
        ids = np.concatenate([best_ids, some[hit // BLOCK] * BLOCK + hit % BLOCK])
        values = np.concatenate([best, scores[hit]])
        order = np.lexsort((ids, -values.round(9)))[:k]
        best_ids, best = ids[order], values[order]
    return best_ids, best


def build_index(terms: np.ndarray, idf: np.ndarray, examples: list[tuple[int, float, float, np.ndarray]]) -> ExampleIndex:
    """Indexes examples (id, toxic, votes, term hashes); those without a known
    term can't be near any text and are left out."""
    vectors = [(id, toxic, votes, *_vector(found, terms, idf)) for id, toxic, votes, found in examples]
    # Examples with the same leading term share blocks, which makes bounds tight.
    vectors = sorted((v for v in vectors if len(v[3])), key=lambda v: (int(v[3][v[4].argmax()]), v[0]))
    number = np.repeat(np.arange(len(vectors)), [len(v[3]) for v in vectors])
    term = np.concatenate([np.empty(0, np.int64), *[v[3] for v in vectors]])
    weight = np.concatenate([np.empty(0), *[v[4] for v in vectors]])
    order = np.lexsort((number, term))
    number, term, weight = number[order], term[order], weight[order]
    count = max(1, -(-len(vectors) // BLOCK))
    cell = term * count + number // BLOCK
    largest = np.zeros(len(terms) * count)
    np.maximum.at(largest, cell, weight)
    edges = np.searchsorted(cell, np.arange(len(terms) * count + 1))
    starts = np.stack([np.append(edges[t * count : (t + 1) * count], edges[(t + 1) * count]) for t in range(len(terms))]) if len(terms) else np.empty((0, count + 1), np.int64)
    return ExampleIndex(
        terms, idf, starts, number, weight, largest.reshape(len(terms), count), np.array([v[0] for v in vectors], np.int64),
        np.array([v[2] for v in vectors]), np.array([v[1] for v in vectors]), [v[3:] for v in vectors],
    )


def learn_examples(
    documents: DataFrame, labels: DataFrame, statistics: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text",
    k: int = 8, max_examples: int = 2000, max_terms: int = 2048, least_documents: int = 4, least_association: float = 5.0,
) -> ExampleIndex:
    """Indexes about max_examples labelled documents of either label, chosen by
    a hash of the id, over the terms whose share differs most between the two
    (by least_association standard errors, in least_documents or more).
    Document frequencies are counted over all of `statistics`.

    Null ids, labels and texts are skipped.  An id labelled twice counts with its
    larger label.  Without examples of both labels no term is known, and every
    text gets the share of toxic labels, or 0.5 without any example.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id).cast("long").alias("id")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    size = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    votes = {y: max(1.0, n / max_examples) for y, n in size.items()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, 1 / votes.get(1, 1.0)).otherwise(1 / votes.get(0, 1.0)))
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id")  # at most the examples' ids

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            found = [np.unique(t) for t in _terms(batch.column("text"))]
            terms, where = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_inverse=True)
            of = np.repeat(toxic, [len(f) for f in found])
            counts = [np.bincount(where, weights=of == y, minlength=len(terms)).astype(np.int64) for y in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, counts)], names=["term", "clean", "toxic"])

    n0, n1 = (max(1.0, size.get(y, 0) / votes.get(y, 1.0)) for y in (0, 1))
    counted = sample.mapInArrow(count_terms, "term long, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic") + 1) / (n0 + n1 + 2)
    error = F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    association = F.abs(F.col("toxic") / n1 - F.col("clean") / n0) / error
    top = counted.where((F.col("clean") + F.col("toxic") >= least_documents) & (association >= least_association))
    top = top.orderBy(association.desc(), "term").limit(max_terms) if len(size) == 2 else top.limit(0)
    terms = np.sort(np.array([r.term for r in top.collect()], np.int64).view(np.uint64))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, frequency = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for found in _terms(batch.column(0)):
                total += 1
                frequency[_vector(found, terms, np.ones(len(terms)))[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.append(total, frequency))], names=["number", "n"])

    frequencies = {r.number: r.n for r in statistics.select(text).mapInArrow(count_documents, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((frequencies.get(-1, 0) + 1) / (np.array([frequencies.get(t, 0) for t in range(len(terms))]) + 1)) + 1

    def known_terms(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([found[np.isin(found, terms)].tobytes() for found in _terms(texts)], pa.binary())]

    rows = with_text_columns(sample, known_terms, "terms binary", keep=["id", "toxic"]).collect()
    examples = [(r.id, float(r.toxic), votes[r.toxic], np.frombuffer(r.terms, np.uint64)) for r in rows]
    return calibrated(build_index(terms, idf, examples), [(toxic, n) for _, toxic, n, found in examples if not len(found)], k)


def evidence(index: ExampleIndex, near: np.ndarray, cosines: np.ndarray, k: int) -> float:
    """The votes of the nearest examples, for toxic or against it, each weighted
    with its squared cosine; a missing example has no weight."""
    return float(cosines**2 @ (2 * index.toxic[near] - 1)) / k


def calibrated(index: ExampleIndex, without_terms: list[tuple[float, float]], k: int) -> ExampleIndex:
    """Fits the logistic curve from evidence to the chance of being toxic, on the
    examples themselves, each judged by the others.  without_terms has the
    label and votes of the examples that are not in the index."""
    x, y, n = [0.0] * len(without_terms), [t for t, _ in without_terms], [v for _, v in without_terms]
    for e, (found, weights) in enumerate(index.vectors):
        near, cosines = nearest(index, found, weights, k + 1)
        others = near != e
        x.append(evidence(index, near[others][:k], cosines[others][:k], k))
    x, y = np.array(x), np.concatenate([y, index.toxic])
    n = np.concatenate([n, index.votes])
    curve, design = np.zeros(2), np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):  # Newton steps, with a weak pull to 0
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -35, 35)))
        step = np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.01 * np.eye(2), design.T @ (n * (y - p)) - 0.01 * curve)
        curve += np.clip(step, -3, 3)
    return index._replace(curve=(float(curve[0]), float(curve[1])))


def _scores(texts: pa.Array, index: ExampleIndex, k: int) -> tuple[list[float], list[np.ndarray], list[np.ndarray]]:
    """Each text's score, nearest examples and their cosines."""
    scores, ids, cosines = [], [], []
    for terms in _terms(texts):
        found, weights = _vector(terms, index.terms, index.idf)
        near, cosine = nearest(index, found, weights, k) if len(found) else (np.empty(0, np.int64), np.empty(0))
        odds = index.curve[0] + index.curve[1] * evidence(index, near, cosine, k)
        scores.append(float(1 / (1 + np.exp(-np.clip(odds, -35, 35)))))
        ids.append(index.ids[near])
        cosines.append(cosine)
    return scores, ids, cosines


def score_toxicity(
    documents: DataFrame, index: ExampleIndex, text: str = "text", k: int = 8, keep: list[str] | None = None
) -> DataFrame:
    """Adds `score`, the chance (0 to 1) that a text is toxic, and the evidence:
    `nearest_examples`, the ids of its nearest labelled examples, with their
    `cosines`.  A text without known terms (also a null or empty one) gets the
    chance of such texts and no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(index)  # bounded by max_examples and max_terms

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores, ids, cosines = _scores(texts, shared.value, k)
        return [pa.array(scores, pa.float64()), pa.array(ids, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))]

    return with_text_columns(documents, compute, "score double, nearest_examples array<long>, cosines array<double>", text, keep)


def without_toxic(documents: DataFrame, index: ExampleIndex, text: str = "text", k: int = 8, rejected: float = 0.7) -> DataFrame:
    """The documents with a score below `rejected`, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(index)  # bounded by max_examples and max_terms

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([s < rejected for s in _scores(batch.column(text), shared.value, k)[0]], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
