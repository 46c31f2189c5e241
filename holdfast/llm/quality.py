"""Quality classifier: logistic regression over hashed word n-grams.

Texts are cut into runs of letters and runs of symbols; a token equal to the
one before it becomes a repeat mark.  Each hashed token and token pair is a
feature that counts its occurrences, divided by the square root of the text's
token count.  The weights are learned with follow-the-regularised-leader
updates on several shards of the labelled sample and averaged, so that
training is spread over tasks; a score is a sparse dot product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import with_text_columns
from holdfast.llm.words import SYMBOLS_APART, blocks, shingles, tokenize

FEATURES = 1 << 18
_REPEAT = np.uint64(0x5EED5EED5EED5EED)
_BIAS = 0  # feature that every text has once


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of the tokens and of the token pairs of a block, and the
    token range of each text."""
    tokens = tokenize(texts, SYMBOLS_APART)
    words = tokens.hashes()
    repeated = np.flatnonzero(words[1:] == words[:-1]) + 1
    repeated = np.setdiff1d(repeated, tokens.texts, assume_unique=False)
    words[repeated] = _REPEAT
    mask = np.uint64(FEATURES - 1)
    return (words & mask).astype(np.int32), (shingles(words, 2) & mask).astype(np.int32), tokens.texts


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text")):
            words, pairs, at = _features(texts)
            ids, values = [], []
            for s, e in zip(at[:-1], at[1:]):
                found, counts = np.unique(np.concatenate([words[s:e], pairs[s : max(s, e - 1)]]), return_counts=True)
                ids.append(np.append(found, _BIAS).astype(np.int32).tobytes())
                values.append(np.append(counts / np.sqrt(max(1, e - s)), 1.0).astype(np.float32).tobytes())
            rows = slice(first, first + len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard")[rows], batch.column("label")[rows], pa.array(ids, pa.binary()), pa.array(values, pa.binary())],
                names=["shard", "label", "ids", "counts"],
            )


def follow_regularised_leader(
    examples: list[tuple[np.ndarray, np.ndarray, float]],
    passes: int = 8,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.1,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights of a logistic regression over sparse examples (feature numbers,
    values, label 0 or 1)."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for ids, values, label in examples:
            old = n[ids]
            w = weights(z[ids], old)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
            g = (p - label) * values
            z[ids] += g - (np.sqrt(old + g * g) - np.sqrt(old)) / alpha * w
            n[ids] = old + g * g
    return weights(z, n).astype(np.float32)


def _train_shard(rows: pa.Table) -> pa.Table:
    order = np.random.default_rng(3).permutation(len(rows))
    ids, values, labels = (rows.column(c).to_pylist() for c in ("ids", "counts", "label"))
    examples = [(np.frombuffer(ids[i], np.int32), np.frombuffer(values[i], np.float32), labels[i]) for i in order]
    return pa.table({"weights": pa.array([follow_regularised_leader(examples).tobytes()], pa.binary())})


def train_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text",
    max_documents: int = 20_000, shard_documents: int = 1250,
) -> np.ndarray:
    """Learns the weights from documents whose id has a 0/1 label.

    Training takes about max_documents labelled documents, chosen by a hash of
    the id, in shards of about shard_documents; texts and labels beyond that do
    not change the model.  Null ids and
    labels are skipped, and an id labelled twice counts with its larger label.
    Without any labelled document all weights are 0, and every score is 0.5.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id).alias("id")).agg(F.max(F.col(label).cast("double")).alias("label"))
    labelled = known.count()
    share = max_documents / max(1, labelled)
    shards = -(-min(max_documents, max(1, labelled)) // shard_documents)
    draw: Column = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    known = known.where(draw < int(share * (1 << 30))).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(known), "id").select("shard", "label", "text")  # at most the sample's ids
    rows = sample.mapInArrow(_training_rows, "shard long, label double, ids binary, counts binary")
    found = rows.groupBy("shard").applyInArrow(_train_shard, "weights binary").collect()
    if not found:
        return np.zeros(FEATURES, np.float32)
    return np.mean([np.frombuffer(r.weights, np.float32) for r in found], axis=0, dtype=np.float32)


def quality_of(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = [np.empty(0)]
    for _, part in blocks(texts):
        words, pairs, at = _features(part)
        s, e = at[:-1], at[1:]
        single = np.concatenate([[0.0], np.cumsum(weights[words], dtype=np.float64)])
        double = np.concatenate([[0.0], np.cumsum(weights[pairs], dtype=np.float64)])
        # The last token of a text starts no pair.
        total = single[e] - single[s] + np.where(e > s, double[np.maximum(e - 1, s)] - double[np.minimum(s, len(pairs))], 0)
        out.append(1 / (1 + np.exp(-np.clip(weights[_BIAS] + total / np.sqrt(np.maximum(1, e - s)), -35, 35))))
    return np.concatenate(out)


def score_quality(documents: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds `score`, the probability (0 to 1) that a text has label 1.  Null and
    empty texts get the score of a text without features."""
    model = documents.sparkSession.sparkContext.broadcast(weights)  # a fixed number of weights
    return with_text_columns(documents, lambda texts: [pa.array(quality_of(texts, model.value))], "score double", text, keep)
