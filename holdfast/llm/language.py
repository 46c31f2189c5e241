"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three characters
of a padded word) of a language's training texts by rank.  A text's own most
frequent n-grams are ranked the same way, and its out-of-place distance to a
profile is the sum over them of how far the two ranks differ, with a fixed
penalty for n-grams that the profile lacks.  The nearest profile wins.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import with_text_columns

PROFILE_SIZE = 400
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text's words, 21 bits for each character."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not letters:
        return np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    # A space in the middle would join two words; a lone space says nothing.
    return np.concatenate([one[one != 32], two, three[one[1:-1] != 32]])


def _counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, int)
    return codes[first], np.diff(np.append(first, len(codes)))


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(where, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in a partition."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    pending: dict[str, list[np.ndarray]] = {}

    def settle(lang: str) -> None:
        codes, counts = _counts(np.concatenate(pending.pop(lang)))
        old = total.get(lang, (np.empty(0, np.int64), np.empty(0, np.int64)))
        total[lang] = _merged([old[0], codes], [old[1], counts])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            waiting = pending.setdefault(lang, [])
            waiting.append(_ngrams(text.as_py()))
            if len(waiting) == 256:
                settle(lang)
    for lang in list(pending):
        settle(lang)
    for lang, (codes, counts) in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "ngram", "n"]
        )


def learn_profiles(documents: DataFrame, lang: str = "lang", text: str = "text", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The `size` most frequent n-grams of each language, most frequent first,
    counted over all given texts.  Null texts and languages are skipped."""
    known = documents.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = known.mapInArrow(_count_by_language, "lang string, ngram long, n long")
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):  # a few hundred rows for each language
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {name: np.array(ngrams, np.int64) for name, ngrams in profiles.items()}


def _ranks(profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the profiles in order, and each one's rank in each profile
    (-1: not in it)."""
    known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(known), len(profiles)), -1)
    for column, ngrams in enumerate(profiles.values()):
        ranks[np.searchsorted(known, ngrams), column] = np.arange(len(ngrams))
    return known, ranks


def _nearest(text: str | None, known: np.ndarray, ranks: np.ndarray, size: int) -> tuple[int, float]:
    """The nearest profile's column and a score, or -1 and 0 without letters."""
    codes, counts = _counts(_ngrams(text or ""))
    if not len(codes) or not ranks.shape[1]:
        return -1, 0.0
    if len(codes) > size:
        least = np.partition(counts, -size)[-size]
        often = counts >= least
        codes, counts = codes[often], counts[often]
    codes = codes[np.argsort(-counts, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    found = np.where((known[at] == codes)[:, None], ranks[at], -1)
    distance = np.where(found < 0, size, np.abs(found - np.arange(len(codes))[:, None])).sum(axis=0)
    best = int(distance.argmin())
    return best, 1.0 - float(distance[best]) / (size * len(codes))


def identify_language(
    documents: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", size: int = PROFILE_SIZE, keep: list[str] | None = None
) -> DataFrame:
    """Adds `lang_pred`, the language of the nearest profile (ties: the first in
    alphabetical order), and `score`, 1 less the share of the largest possible
    distance.  Texts that are null or have no letter get `und` and 0, as do all
    texts when there is no profile."""
    names = sorted(profiles)
    known, ranks = _ranks({name: profiles[name] for name in names})

    def compute(texts: pa.Array) -> list[pa.Array]:
        best = [_nearest(t.as_py(), known, ranks, size) for t in texts]
        return [pa.array([UNKNOWN if b < 0 else names[b] for b, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())]

    return with_text_columns(documents, compute, "lang_pred string, score double", text, keep)
