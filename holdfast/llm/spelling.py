"""Groups of spelling variants among the words of a corpus.

Two words are near each other if one edit turns one into the other.  To find such
pairs, each letter is mapped to one of a few symbols.  All strings within one edit
of such a reduced word are few enough to list; those that are reduced words
themselves lead to the candidates, which are compared letter by letter.

A vocabulary is small on disk and large in memory, so its joins sort and merge: Spark
would judge it by its size on disk and collect it on the driver to broadcast it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.store import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[A-Za-zÀ-ÿ]+"
_LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))


def runs_of_letters(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _reduced(word: Column, symbols: int) -> Column:
    return F.translate(word, _LETTERS, "".join(LOWER[ord(letter) % symbols] for letter in _LETTERS))


def _within_one_edit(reduced: Column, symbols: int) -> Column:
    """Hashes of all strings over the symbols that are at most one edit away."""

    def edits(at: Column) -> Column:
        head, after = F.substring(reduced, F.lit(1), at - 1), F.substring(reduced, at + 1, F.length(reduced))
        tail = F.substring(reduced, at, F.length(reduced))
        changed = [F.concat(head, F.lit(s), end) for s in LOWER[:symbols] for end in (after, tail)]
        return F.transform(F.array(F.concat(head, after), *changed), lambda s: F.xxhash64(s))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(reduced) + 1), edits)))


def _near_words(words: DataFrame, symbols: int) -> DataFrame:
    """All ordered pairs of words (word, near, near_n) that are one edit apart."""
    reduced = words.select(_reduced(F.col("word"), symbols).alias("reduced")).distinct()
    edits = reduced.select(F.xxhash64("reduced").alias("own"), F.explode(_within_one_edit(F.col("reduced"), symbols)).alias("other"))
    joined = saved(edits.join(reduced.select(F.xxhash64("reduced").alias("other")).hint("merge"), "other"), "reduced-words")
    keyed = words.select("word", "n", F.xxhash64(_reduced(F.col("word"), symbols)).alias("own"))
    others = keyed.select(F.col("own").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    return keyed.join(joined.hint("merge"), "own").join(others.hint("merge"), "other").where(one_edit).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows forms (word, form) to the last one.  Each round doubles the steps;
    as counts grow with each form, there are only a few."""
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(
            roots.join(further.hint("merge"), "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5, symbols: int = 6
) -> DataFrame:
    """The words of all texts and the more frequent word that each is a variant
    of: word, form, root, n, n_near, form_n.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower
    case, of at least least_length letters and least_count occurrences n.  Of the
    n_near words that differ by one inserted, deleted or replaced letter, form is
    the most frequent (ties: the first in code-point order) if it occurs at least
    ratio times as often, else null.  root is the last word that forms lead to,
    or the word itself.  Repeated documents count each time, null texts have no
    words, and a table without such words gives no rows.
    """
    found = docs.select(F.explode(runs_of_letters(F.col(f"`{text}`"))).alias("word"))
    counted = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = saved(counted.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("below"), F.col("near").alias("form")))
    near = _near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.below") >= ratio * F.col("n")
    judged = saved(
        words.join(near.hint("merge"), "word", "left").select(
            "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.below")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
