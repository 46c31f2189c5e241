"""Language-model scores of whole texts.

Words are counted over all training documents.  Their subword ids, from a public
tokenizer's ranks, feed a small causal self-attention model, of which each shard
of the training documents improves a copy; the copies are averaged after each
round.  A text is scored in overlapping windows that score each token once.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from holdfast.llm import attention
from holdfast.llm.store import saved
from holdfast.llm.words import Tokens, blocks, tokenize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END = 0  # model id of a text's end, which also stands before its start
OTHER = attention.IDS  # model id of all subwords without one of their own

# A word with at least this share of all tokens is looked up in memory; there can
# be only 1 / FREQUENT of them, of 16 bytes each.  Each other word of a text moves
# in a shuffle.
FREQUENT = 5e-7
WINDOWS_PER_SHARD = 32_768
WINDOWS_PER_RUN = 64  # consecutive windows of a text that go to one shard
LEAST_STEPS = 500  # training steps of a shard in each round

_WORD, _SUBWORD, _TEXT, _WINDOW = 0, 1, 2, 3


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(b) for b in table]
    return encoding, sizes


class _Block(NamedTuple):
    """A block's words as numbers of its distinct words, and their subwords."""

    tokens: Tokens
    hashes: np.ndarray  # of the distinct words
    word: np.ndarray  # number of each word in the block
    subwords: np.ndarray  # of all distinct words, one after the other
    edges: np.ndarray  # subwords of distinct word w are edges[w]:edges[w + 1]


def _block(texts: pa.Array, ranks: bytes) -> _Block:
    """Each distinct word is split into subwords once."""
    encoding, sizes = _encoding(ranks)
    tokens = tokenize(texts)
    hashes, first, word = np.unique(tokens.hashes(), return_index=True, return_inverse=True)
    data = tokens.data.tobytes()
    distinct = [data[s:e] for s, e in zip(tokens.starts[first].tolist(), tokens.ends[first].tolist())]
    # Each word has a space before it, which no subword of the word before takes in.
    joined = b" " + b" ".join(distinct) if distinct else b""
    found = np.array(encoding.encode_ordinary(joined.decode("utf-8", "replace")), np.int64)
    ends = np.cumsum([len(w) + 1 for w in distinct], dtype=np.int64)
    at = np.cumsum(sizes[found]) - sizes[found]
    return _Block(tokens, hashes, word, found, np.append(0, np.searchsorted(at, ends)))


def _sequences(block: _Block, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model ids of a block's texts, each between two END, and the edges of
    the texts."""
    own, count = ids[block.subwords], np.diff(block.edges)[block.word]
    flat = own[np.repeat(block.edges[block.word] - np.cumsum(count) + count, count) + np.arange(count.sum())]
    edges = np.append(0, np.cumsum(count))[block.tokens.texts]
    out = np.full(len(flat) + 2 * len(block.tokens), END, np.int64)
    out[np.arange(len(flat)) + 1 + 2 * np.repeat(np.arange(len(edges) - 1), np.diff(edges))] = flat
    return out, edges + 2 * np.arange(len(edges))


def _training_windows(flat: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows of texts' model ids, in which each id but a text's
    first is predicted once: the windows, filled up with -1, and the text and
    the number in it of each."""
    row, number = _numbered(edges, attention.CONTEXT)
    at = (edges[row] + number * attention.CONTEXT)[:, None] + np.arange(attention.CONTEXT + 1)
    end = edges[row + 1][:, None]
    return np.where(at < end, flat[np.minimum(at, end - 1)], -1).astype(np.int16), row, number


def _numbered(edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the number in it of each part that predicts `size` ids."""
    count = -(-(np.diff(edges) - 1) // size)
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def _runs(flat: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """Texts' model ids in runs that hold WINDOWS_PER_RUN training windows or the rest
    of a text: the text, the run's number in it, its length and its ids, compressed.
    A run begins with the last id of the one before."""
    size = WINDOWS_PER_RUN * attention.CONTEXT
    flat = flat.astype(np.int16)
    for row, number in zip(*(part.tolist() for part in _numbered(edges, size))):
        start = edges[row] + number * size
        ids = flat[start : min(start + size + 1, edges[row + 1])]
        yield row, number, len(ids), pa.compress(ids.tobytes(), "zstd", asbytes=True)


def _windows_of_runs(lengths: list[int], runs: list[bytes]) -> np.ndarray:
    """The training windows of compressed runs, sorted."""
    flat = np.frombuffer(b"".join(pa.decompress(r, 2 * n, "zstd", asbytes=True) for n, r in zip(lengths, runs)), np.int16)
    windows = _training_windows(flat, np.append(0, np.cumsum(lengths)))[0]
    return np.sort(windows.view(f"S{windows.itemsize * windows.shape[1]}").ravel()).view(np.int16).reshape(windows.shape)


class LanguageModel(NamedTuple):
    """What scoring needs: word counts as a table, the rest in memory."""

    words: DataFrame  # word (hash), n
    frequent: np.ndarray  # sorted hashes of frequent words
    frequent_counts: np.ndarray
    train_tokens: int
    train_texts: int  # the count of the end token
    distinct: int  # words that occur, and the end token
    ids: np.ndarray  # model id of each subword
    rest: np.ndarray  # log probability of each subword among those without a model id
    model: attention.Model
    ranks: bytes


def _count(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the words, subwords, texts and training windows of a partition."""
        subwords, texts, windows, pending, size = np.zeros(len(_encoding(ranks)[1]), np.int64), 0, 0, [], 0

        def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["kind", "key", "n"])

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, where = np.unique(np.concatenate([k for k, _ in pending]), return_inverse=True)
            return keys, np.bincount(where, weights=np.concatenate([n for _, n in pending]), minlength=len(keys))

        for batch in batches:
            for _, part in blocks(batch.column("text")):
                block = _block(part, ranks)
                counts = np.bincount(block.word, minlength=len(block.hashes))
                np.add.at(subwords, block.subwords, np.repeat(counts, np.diff(block.edges)))
                texts += len(part)
                lengths = np.diff(np.append(0, np.cumsum(np.diff(block.edges)[block.word]))[block.tokens.texts])
                windows += int((-(-(lengths + 1) // attention.CONTEXT)).sum())
                pending.append((block.hashes.view(np.int64), counts))
                size += len(counts)
                if size > 2_000_000:
                    pending, size = [merged()], 0
                    if len(pending[0][0]) > 1_000_000:
                        yield rows(_WORD, *pending.pop())
        if pending:
            yield rows(_WORD, *merged())
        used = np.flatnonzero(subwords)
        yield rows(_SUBWORD, used, subwords[used])
        yield rows(_TEXT, np.zeros(1), np.array([texts]))
        yield rows(_WINDOW, np.zeros(1), np.array([windows]))

    return run


def learn_language(
    documents: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text", rounds: int = 2, rate: float = 0.01
) -> LanguageModel:
    """Counts all words of the documents and trains the model on all their
    subwords, in shards of about WINDOWS_PER_SHARD windows.  Texts are dealt to the
    shards once, as compressed model ids, which stay on the executors' disks until
    the last round.

    ranks is the content of a .tiktoken file.  Null texts count as empty.
    Without documents every count is 0 and the model stays as it starts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text).alias("text"))
    drawn = documents.select(F.col(text).alias("text"), F.xxhash64(id, text).alias("draw"))
    file = spark.sparkContext.broadcast(ranks)  # a tokenizer's file, below 2 MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(file.value)(batches)

    counts = saved(texts.mapInArrow(count, "kind long, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts")
    words = counts.where(F.col("kind") == _WORD).select(F.col("key").alias("word"), "n")
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_texts, n_windows = (sum(r.n for r in counts.where(F.col("kind") == kind).collect()) for kind in (_TEXT, _WINDOW))
    subwords = {r.key: r.n for r in counts.where(F.col("kind") == _SUBWORD).collect()}  # at most the tokenizer's ids
    top = sorted(subwords, key=lambda k: (-subwords[k], k))[: attention.IDS - 1]
    size = len(_encoding(ranks)[1])
    ids = np.full(size, OTHER, np.int64)
    ids[top] = np.arange(1, len(top) + 1)
    rest = np.array([subwords.get(k, 0) + 0.5 for k in range(size)])
    rest[top] = 0
    rest = np.log(np.maximum(rest, 1e-300) / max(rest.sum(), 1e-300))
    rest[top] = 0
    often = words.where(F.col("n") >= max(2.0, FREQUENT * (total + n_texts))).toPandas().sort_values("word")

    known = spark.sparkContext.broadcast(ids)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in blocks(batch.column("text")):
                draws = batch.column("draw").to_numpy()[first : first + len(part)]
                runs = _runs(*_sequences(_block(part, file.value), known.value))
                while some := list(islice(runs, 4096)):  # a long text has many
                    row, number, lengths, ids = zip(*some)
                    own = draws[list(row)] + np.array(number)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(lengths, pa.int32()), pa.array(ids, pa.binary())], names=["draw", "length", "ids"])

    shards = max(1, -(-n_windows // WINDOWS_PER_SHARD))
    dealt = drawn.mapInArrow(draw, "draw long, length int, ids binary").select(F.pmod(F.xxhash64("draw"), F.lit(shards)).alias("shard"), "length", "ids")
    # A fixed number of partitions keeps small shards, which take long, out of one task.
    dealt = dealt.repartition(shards, "shard").persist(StorageLevel.DISK_ONLY)
    model_counts = np.bincount(ids[list(subwords)], weights=list(subwords.values()), minlength=attention.IDS + 1) if subwords else np.zeros(attention.IDS + 1)
    model_counts[END] = n_texts
    model = attention.new_model(model_counts)
    for step in range(rounds):
        start = attention.pack(model)

        def improve(rows: pa.Table) -> pa.Table:
            own = _windows_of_runs(rows.column("length").to_pylist(), rows.column("ids").to_pylist()).astype(np.int64)
            size = min(64, max(16, len(own) // LEAST_STEPS))
            better = attention.train(attention.unpack(start), own, max(1, size * LEAST_STEPS // len(own)), rate / (1 + 3 * step), size, seed=step)
            return pa.table({"shard": rows.column("shard")[:1], "n": [1], "model": [attention.pack(better)]})

        def average(rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(m, np.float32) * n for m, n in zip(rows.column("model").to_pylist(), rows.column("n").to_pylist()))
            n = sum(rows.column("n").to_pylist())
            return pa.table({"shard": rows.column("shard")[:1], "n": [n], "model": [(total / n).astype(np.float32).tobytes()]})

        kind = "shard long, n long, model binary"
        copies = dealt.groupBy("shard").applyInArrow(improve, kind)
        left = shards
        while left > 64:
            left = -(-left // 64)
            copies = copies.withColumn("shard", F.pmod("shard", F.lit(left))).groupBy("shard").applyInArrow(average, kind)
        if better := copies.collect():  # at most 64 small models
            total_n = sum(r.n for r in better)
            model = attention.unpack((sum(np.frombuffer(r.model, np.float32) * r.n for r in better) / total_n).astype(np.float32).tobytes())
    dealt.unpersist()
    return LanguageModel(
        words, often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64), int(total + n_texts), int(n_texts),
        int(distinct + (n_texts > 0)), ids, rest, model, ranks,
    )


def _text_scores(block: _Block, lm: LanguageModel) -> np.ndarray:
    """The log10 probability of each text's subwords and end."""
    flat, edges = _sequences(block, lm.ids)
    at, scored = attention.windows_of(edges[:-1], edges[1:] - 1)
    out = np.zeros(len(flat))
    begins = scored[:, 0]  # a text's first window scores all its places
    for group in (np.flatnonzero(begins), np.flatnonzero(~begins)):
        for s in range(0, len(group), 256):
            rows, now = at[group[s : s + 256]], scored[group[s : s + 256]]
            out[rows[now]] = attention.log_probabilities(lm.model, flat[rows], flat[rows + 1], now)
    sums = np.append(0, np.cumsum(out))
    result = sums[edges[1:]] - sums[edges[:-1]]
    per_word = np.append(0, np.cumsum(lm.rest[block.subwords]))
    per_word = per_word[block.edges[1:]] - per_word[block.edges[:-1]]
    rest = np.append(0, np.cumsum(per_word[block.word]))[block.tokens.texts]
    return (result + np.diff(rest)) / np.log(10)


def score_language(documents: DataFrame, lm: LanguageModel, id: str = "doc_id", text: str = "text", extra: list[str] | None = None) -> DataFrame:
    """The id and the columns in extra with n_tokens (words and one end), n_known
    (those that the training documents have), train_tokens, base_score (log10
    probability by single-word counts) and score (by the model, over the words'
    subwords).

    Words are split at white space, with A-Z in lower case.  A null or empty text
    is its end alone.  Repeated rows and null ids are scored like others.
    """
    spark = documents.sparkSession
    keep = [id, *(extra or [])]
    shared = spark.sparkContext.broadcast(lm._replace(words=None))  # at most 1 / FREQUENT words and fixed tables
    rows = documents.select(*keep, F.col(text).alias("text"))
    added = "n_words long, known long, logs double, rare array<long>, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, part in blocks(batch.column("text")):
                block = _block(part, model.ranks)
                hashes = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(model.frequent, hashes), max(0, len(model.frequent) - 1))
                hit = model.frequent[at] == hashes if len(model.frequent) else np.zeros(len(hashes), bool)
                logs = np.where(hit, np.log10((model.frequent_counts[at] if len(model.frequent) else 0) + 0.5), 0.0)
                edges = block.tokens.texts
                known = np.diff(np.append(0, np.cumsum(hit[block.word]))[edges])
                sums = np.diff(np.append(0, np.cumsum(logs[block.word]))[edges])
                rare = np.flatnonzero(~hit[block.word])
                lists = pa.LargeListArray.from_arrays(pa.array(np.searchsorted(rare, edges), pa.int64()), pa.array(hashes[block.word[rare]]))
                columns = [batch.column(c)[first : first + len(part)] for c in keep]
                columns += [pa.array(np.diff(edges)), pa.array(known), pa.array(sums), lists.cast(pa.list_(pa.int64())), pa.array(_text_scores(block, model))]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_words", "known", "logs", "rare", "score"])

    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    scored = saved(rows.mapInArrow(score, f"{kinds}, {added}").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Counts of the other words come by a join, one row for each text and word.
    rare = scored.select("row", F.explode("rare").alias("word")).join(lm.words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5) - float(np.log10(0.5))).alias("gain"))
    total = float(np.log10(lm.train_tokens + 0.5 * (lm.distinct + 1)))
    end = float(np.log10(lm.train_texts + 0.5))
    base = F.col("logs") + F.size("rare") * float(np.log10(0.5)) + F.coalesce("gain", F.lit(0.0)) + end - (F.col("n_words") + 1) * total
    return scored.join(rare, "row", "left").select(
        *keep, (F.col("n_words") + 1).alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0)) + int(lm.train_texts > 0)).alias("n_known"),
        F.lit(lm.train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
