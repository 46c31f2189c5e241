"""Passages that repeat across documents, found by collinear chaining.

Seeds are runs of words, chosen so that any longer shared run holds one.  Each
seed is joined with its first document only, so that a passage in many documents
gives one match for each of them.  Ordered matches between two documents are
chained with gap costs through a Fenwick tree, and the words around a chain are
aligned to find the whole passage, with substituted, added or missing words.

The seeds of one passage can have different first documents, each with a part of
it.  So whole runs of the least length are joined with their first document too,
where their seeds are shared; this finds every passage repeated word for word.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.ids import rows_near_ids
from holdfast.llm.store import saved
from holdfast.llm.words import blocks, shingles, tokenize

SEED_WORDS = 8
WINDOW = 16  # every run of SEED_WORDS + WINDOW - 1 words holds a seed
GAP_COST = 0.2  # for each word skipped in either document
LONGEST_GAP = 60
MARGIN = SEED_WORDS + 2 * WINDOW  # words beyond a chain that may still belong to it
MISMATCH = 2.0

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text")):
            tokens = tokenize(texts)
            runs = shingles(tokens.hashes(), SEED_WORDS)
            out = [[np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]]
            for i, (s, e) in enumerate(zip(tokens.texts[:-1], tokens.texts[1:])):
                own = runs[s : e - SEED_WORDS + 1] if e - s >= SEED_WORDS else runs[:0]
                if not len(own):
                    continue
                windows = np.lib.stride_tricks.sliding_window_view(own, min(WINDOW, len(own)))
                at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
                at = at[np.append(True, own[at[1:]] != own[at[:-1]])]  # a repeated word is one seed
                out[0].append(own[at])
                out[1].append(np.full(len(at), first + i))
                out[2].append(at)
            seed, row, at = map(np.concatenate, out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed.view(np.int64)), batch.column("doc").take(pa.array(row)), pa.array(at)], names=["seed", "doc", "at"]
            )


def _whole_runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of least_words words of which every seed is in other documents too."""
        windows = max(1, least_words - SEED_WORDS - WINDOW + 2)  # that lie in a run
        for batch in batches:
            shared = batch.column("seeds")
            for first, texts in blocks(batch.column("text")):
                tokens = tokenize(texts)
                hashes = tokens.hashes()
                seeds, whole = shingles(hashes, SEED_WORDS), shingles(hashes, least_words)
                out = [[np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]]
                for i, (s, e) in enumerate(zip(tokens.texts[:-1], tokens.texts[1:])):
                    if e - s < max(least_words, SEED_WORDS + WINDOW - 1):
                        continue
                    lowest = np.lib.stride_tricks.sliding_window_view(seeds[s : e - SEED_WORDS + 1], WINDOW).min(axis=1)
                    known = np.isin(lowest, shared[first + i].values.to_numpy().view(np.uint64))
                    sums = np.append(0, np.cumsum(known))
                    at = np.flatnonzero(sums[windows:] - sums[:-windows] == windows)
                    out[0].append(whole[s + at])
                    out[1].append(np.full(len(at), first + i))
                    out[2].append(at)
                found, row, at = map(np.concatenate, out)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("doc").take(row), batch.column("row").take(row), pa.array(at)], names=["run", "doc", "row", "at"]
                )

    return run


def _exact_passages(rows: DataFrame, shared: DataFrame, least_words: int) -> DataFrame:
    """Where documents repeat least_words or more words of an earlier one without
    a change: doc, row (the text's hash), source, from and to.  `shared` has the
    seeds that several documents have, with their documents."""
    known = shared.groupBy("doc").agg(F.collect_set("seed").alias("seeds"))
    repeating = rows_near_ids(rows, shared, "doc").withColumn("row", F.xxhash64("text"))
    runs = saved(repeating.join(known, "doc").mapInArrow(_whole_runs(least_words), "run long, doc long, row long, at long"), "passage-runs")
    first = runs.groupBy("run").agg(F.min("doc").alias("source"), F.max("doc").alias("last")).where("source != last")
    places = runs.join(first, "run").where("doc != source").groupBy("doc", "row", "source").agg(F.collect_set("at").alias("places"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end = [], [], []
            for i, places in enumerate(batch.column("places")):
                at = np.sort(places.values.to_numpy())
                gap = np.flatnonzero(np.diff(at) > 1)
                start += at[np.append(0, gap + 1)].tolist()
                end += (at[np.append(gap, len(at) - 1)] + least_words).tolist()
                row += [i] * (len(gap) + 1)
            kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("doc", "row", "source")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["doc", "row", "source", "from", "to"])

    return places.mapInArrow(merge, "doc long, row long, source long, from long, to long")


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chains of two or more matches (word in one document, word in the other),
    each as its word ranges in both.

    A chain's score is its seeds' words less GAP_COST for each word between
    them.  The best predecessor of a match is the largest value before it in
    both documents, which a Fenwick tree over the second one's ranks keeps.
    """
    matches = sorted(set(matches))
    rank = {q: r for r, q in enumerate(sorted({q for _, q in matches}), 1)}
    tree = [(0.0, -1)] * (len(rank) + 1)
    scores, before, waiting, done = [], [], [], 0
    for i, (p, q) in enumerate(matches):
        while done < i and matches[done][0] < p:  # only matches at an earlier word
            value, r = waiting[done], rank[matches[done][1]]
            while r < len(tree):
                if value > tree[r]:
                    tree[r] = value
                r += r & -r
            done += 1
        best, r = (0.0, -1), rank[q] - 1
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gained = best[0] - GAP_COST * (p + q) if best[1] >= 0 else 0.0
        scores.append(SEED_WORDS + max(0.0, gained))
        before.append(best[1] if gained > 0 else -1)
        waiting.append((scores[-1] + GAP_COST * (p + q), i))
    found, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain: list[tuple[int, int]] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if chain and max(chain[-1][0] - matches[i][0], chain[-1][1] - matches[i][1]) > LONGEST_GAP:
                found.append(chain)
                chain = []
            chain.append(matches[i])
            i = before[i]
        found.append(chain)
    return [(c[-1][0], c[0][0] + SEED_WORDS, c[-1][1], c[0][1] + SEED_WORDS) for c in found if len(c) > 1]


def _best_run(gains: np.ndarray) -> tuple[int, int]:
    """The range with the largest sum."""
    sums = np.concatenate([[0.0], np.cumsum(gains)])
    lowest = np.minimum.accumulate(sums)
    end = int((sums - lowest).argmax())
    return int(sums[: end + 1].argmin()), end


def _local_end(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Where the best local alignment of two word lists ends in each."""
    columns = np.arange(len(b) + 1) * MISMATCH
    row, best, end = np.zeros(len(b) + 1), 0.0, (0, 0)
    for i, word in enumerate(a, 1):
        new = np.maximum(0, row - MISMATCH)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(new + columns) - columns
        if row.max() > best:
            best, end = float(row.max()), (i, int(row.argmax()))
    return end


def align(a: list[str], b: list[str], chain: tuple[int, int, int, int], least_words: int, least_equal: float) -> tuple[int, int, float]:
    """The part of a that b repeats, around a chain's word ranges in both: its
    word range, and the share of its words that are equal.

    A chain without shift is compared word by word.  If it has one, or that gives
    less than least_words, the words beyond its first and last seed are aligned,
    or all words if too few are equal."""
    numbers: dict[str, int] = {}
    x, y = (np.array([numbers.setdefault(w.lower(), len(numbers)) for w in words], np.int64) for words in (a, b))
    a_from, a_to, b_from, b_to = chain
    shift = a_from - b_from
    if shift == a_to - b_to:
        start = max(0, shift)
        length = max(0, min(len(x), len(y) + shift) - start)
        same = x[start : start + length] == y[start - shift : start - shift + length]
        s, e = _best_run(np.where(same, 1.0, -MISMATCH))
        if e - s >= least_words:
            return start + s, start + e, float(same[s:e].mean())

    def between(start: int, end: int, other_start: int, other_end: int) -> tuple[int, int, float]:
        shared = np.isin(x[start:end], y[other_start:other_end])
        return start, end, float(shared.mean()) if end > start else 0.0

    more, other_more = _local_end(x[a_to - SEED_WORDS :], y[b_to - SEED_WORDS :])
    back, other_back = _local_end(x[: a_from + SEED_WORDS][::-1], y[: b_from + SEED_WORDS][::-1])
    found = between(
        a_from + SEED_WORDS - back, a_to - SEED_WORDS + more, b_from + SEED_WORDS - other_back, b_to - SEED_WORDS + other_more
    )
    if found[2] >= least_equal:
        return found
    end, other = _local_end(x, y)
    back, other_back = _local_end(x[:end][::-1], y[:other][::-1])
    return between(end - back, end, other - other_back, other)


def repeated_passages(
    documents: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 40, least_equal: float = 0.8,
) -> DataFrame:
    """Passages that a document shares with one of a smaller id: the id,
    `source_id` (the earlier document), `first_word` and `n_words` (where the
    passage lies in the document), `equal_words` (the share of its words that the
    source has) and the `passage`.

    Passages have least_words or more.  Words are split at white space and
    compared with A-Z in lower case.  Repetition within one document is not
    reported, nor are rows with a null id or text; repeated rows count once.
    """
    rows = documents.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")).dropna()
    seeds = saved(rows.mapInArrow(_seeds, "seed long, doc long, at long"), "passage-seeds")
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last")).where("first.doc != last")
    shared = saved(seeds.join(first.drop("last"), "seed"), "shared-seeds")
    matches = shared.where("doc != first.doc")
    matches = matches.groupBy("doc", F.col("first.doc").alias("source")).agg(F.collect_list(F.struct("at", F.col("first.at").alias("source_at"))).alias("matches"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "source", "a_from", "a_to", "b_from", "b_to"]
        for batch in batches:
            out = []
            for doc, source, pairs in zip(*(batch.column(c).to_pylist() for c in ("doc", "source", "matches"))):
                out += [(doc, source, *c) for c in chains([(m["at"], m["source_at"]) for m in pairs])]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(6)], names=names)

    kinds = "doc long, source long, a_from long, a_to long, b_from long, b_to long"
    found = saved(matches.where(F.size("matches") > 1).mapInArrow(chain, kinds), "passage-chains")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, last = [], None  # each piece's words, with a space between them
            for content, s, e in zip(*(batch.column(c).to_pylist() for c in ("text", "from", "to"))):
                if content is not last:
                    split, last = _WORD.findall(content), content
                words.append(" ".join(split[s:e]))
            kept = ["doc", "from", "to", "later", "earlier"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(words, pa.string())], names=[*kept, "words"])

    def side(doc: str, start: str, end: str) -> DataFrame:
        place = [F.col(doc).alias("doc"), F.greatest(F.col(start) - MARGIN, F.lit(0)).alias("from"), (F.col(end) + MARGIN).alias("to")]
        return found.select(*place, F.lit(doc == "doc").alias("later"), F.lit(doc == "source").alias("earlier"))

    asked = side("doc", "a_from", "a_to").union(side("source", "b_from", "b_to"))
    asked = asked.groupBy("doc", "from", "to").agg(F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    pieces = asked.join(rows_near_ids(rows, asked, "doc"), "doc").mapInArrow(cut, "doc long, from long, to long, later boolean, earlier boolean, words string")
    pieces = saved(pieces.distinct(), "passage-words")

    def piece(prefix: str, doc: str) -> DataFrame:
        return pieces.where("later" if doc == "doc" else "earlier").select(F.col("doc").alias(doc), F.col("from").alias(f"{prefix}_start"), F.col("to").alias(f"{prefix}_end"), F.col("words").alias(f"{prefix}_words"))

    for prefix in "ab":
        found = found.withColumn(f"{prefix}_start", F.greatest(F.col(f"{prefix}_from") - MARGIN, F.lit(0))).withColumn(f"{prefix}_end", F.col(f"{prefix}_to") + MARGIN)
    both = found.join(piece("a", "doc"), ["doc", "a_start", "a_end"]).join(piece("b", "source"), ["source", "b_start", "b_end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                chain = tuple(r[f"{side}_{end}"] - r[f"{side}_start"] for side in "ab" for end in ("from", "to"))
                a_words, b_words = (r[c].split(" ") if r[c] else [] for c in ("a_words", "b_words"))
                s, e, equal = align(a_words, b_words, chain, least_words, least_equal)
                if e - s >= least_words and equal >= least_equal:
                    out.append((r["doc"], r["source"], r["a_start"] + s, e - s, equal, " ".join(a_words[s:e])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.string())
            names = ["doc", "source_id", "first_word", "n_words", "equal_words", "passage"]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)], names=names)

    kinds = "doc long, source_id long, first_word long, n_words long, equal_words double, passage string"
    aligned = saved(both.mapInArrow(compare, kinds).distinct(), "passages-aligned")
    covered = aligned.select("doc", F.col("first_word").alias("start"), (F.col("first_word") + F.col("n_words")).alias("end"))
    exact = _exact_passages(rows, shared, least_words)
    exact = exact.join(covered, (exact["doc"] == covered["doc"]) & (F.col("start") <= F.col("from")) & (F.col("end") >= F.col("to")), "left_anti")
    exact = saved(exact, "exact-passages")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [" ".join(_WORD.findall(t)[s:e]) for t, s, e in zip(*(batch.column(c).to_pylist() for c in ("text", "from", "to")))]
            lengths = [e - s for s, e in zip(*(batch.column(c).to_pylist() for c in ("from", "to")))]
            columns = [batch.column("doc"), batch.column("source"), batch.column("from"), pa.array(lengths, pa.int64()), pa.array([1.0] * len(lengths), pa.float64()), pa.array(passages, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "source_id", "first_word", "n_words", "equal_words", "passage"])

    more = exact.join(rows_near_ids(rows, exact, "doc").withColumn("row", F.xxhash64("text")), ["doc", "row"]).mapInArrow(read, kinds).distinct()
    return aligned.unionByName(more).withColumnRenamed("doc", id)


def _without(text: str, passages: list[dict]) -> str:
    """The text without the passages; a passage that is not where it was found
    (the id belongs to another text too) stays."""
    words = list(_WORD.finditer(text))
    drop = np.zeros(len(words) + 1, bool)
    for p in passages:
        s, e = p["first_word"], p["first_word"] + p["n_words"]
        if " ".join(w[0] for w in words[s:e]) == p["passage"]:
            drop[s:e] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], drop])))
    kept, at = [], 0
    for s, e in zip(edges[::2], edges[1::2]):
        kept.append(text[at : words[s].start()])
        at = words[e].start() if e < len(words) else len(text)
    return "".join([*kept, text[at:]])


def without_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", size: str = "n_chars") -> DataFrame:
    """The documents without the passages that an earlier document has, and with
    their new length in `size`, if there is such a column.  Documents of which
    no word is left go; others that repeat nothing stay as they are."""
    found = repeated_passages(documents, id, text)
    found = found.groupBy(F.col(id).alias("_id")).agg(F.collect_list(F.struct("first_word", "n_words", "passage")).alias("_passages"))
    joined = documents.join(found, documents[id] == found["_id"], "left").drop("_id")
    schema = documents.schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, passages = batch.column(text).to_pylist(), batch.column("_passages").to_pylist()
            new = [_without(t, p) if p and t else t for t, p in zip(texts, passages)]
            keep = pa.array([n == t or bool(_WORD.search(n)) for n, t in zip(new, texts)], pa.bool_())
            columns = [batch.column(c) for c in schema.names]
            columns[schema.names.index(text)] = pa.array(new, columns[schema.names.index(text)].type)
            if size in schema.names:
                old = columns[schema.names.index(size)]
                sizes = [o if n == t else len(n) for n, t, o in zip(new, texts, old.to_pylist())]
                columns[schema.names.index(size)] = pa.array(sizes, old.type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(keep)

    return joined.mapInArrow(remove, schema)
