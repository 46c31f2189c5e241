"""Benchmark decontamination by spaced seeds.

A seed is a hash of the words at some positions of a span; the mask's other
positions may hold any word, so a copy with substituted words still shares
seeds with its benchmark item.  The seeds of all positions of all texts are
joined with those of the benchmark, and around each hit the two texts are
compared word by word.  Everything runs in built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compared positions of a span are 1.
MASKS = ("1110111011", "1101101111", "1011110111")
SPAN = len(MASKS[0])

# Texts are compared in parts with this many positions, so that no row carries a
# long text.
PART = 256

# The benchmark is sent whole to every executor up to this many seeds (about 150 MB).
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def parts_of(texts: DataFrame, text: str, keep: list[str], window: int) -> DataFrame:
    """The columns in keep with `first`, `skipped` and `words` of each part of a
    text: its first word's number, the words before its own positions and all its
    words, which hold the window around each of its positions."""
    split = texts.select(*keep, F.inline(F.array(F.struct(_words(F.col(text)).alias("_all")))))

    def part(start: Column) -> Column:
        skipped = F.least(start, F.lit(window - SPAN))
        words = F.slice("_all", start - skipped + 1, skipped + PART + window - 1)
        return F.struct((start - skipped).alias("first"), skipped.alias("skipped"), words.alias("words"))

    starts = F.when(F.size("_all") >= SPAN, F.sequence(F.lit(0), F.size("_all") - SPAN, F.lit(PART)))
    return split.select(*keep, F.inline(F.transform(starts, part)))


def seeds_of(parts: DataFrame, keep: list[str], at: str) -> DataFrame:
    """The columns in keep with each position of a part and its seed by each mask."""
    last = F.least(F.col("skipped") + PART - 1, F.size("words") - SPAN)
    placed = parts.select(*dict.fromkeys([*keep, "words"]), F.explode(F.sequence("skipped", last)).alias(at))
    return placed.select(*keep, at, F.explode(F.array(*[
        F.xxhash64(F.lit(m), *[F.get("words", F.col(at) + i) for i, kept in enumerate(mask) if kept == "1"])
        for m, mask in enumerate(MASKS)
    ])).alias("seed"))


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", item: str = "item_id", text: str = "text",
    window: int = 20, least_words: int = 13, least_equal: float = 0.8, broadcast_seeds: int = BROADCAST_SEEDS,
) -> DataFrame:
    """The documents that repeat a passage of a benchmark item, a row for each
    document and item: their ids, `first_word` (the passage's first word in the
    document) and `equal_words`.

    Around each seed hit, the aligned run of up to `window` words with the most
    equal ones is taken; least_equal of its words, and least_words, must be equal.  Texts
    below least_words (also null and empty ones) never overlap.  Repeated rows
    count once, and null ids are kept as an id of their own.

    Seeds carry no words.  A benchmark of up to broadcast_seeds seeds is broadcast;
    for a larger one, the documents' seeds are shuffled and the words fetched for hits.
    """
    items = parts_of(benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")), "text", ["item"], window)
    items = items.select("item", "skipped", "words", F.xxhash64("skipped", "words").alias("content")).distinct()
    # Items with equal words are compared once.
    contents = items.dropDuplicates(["content"])
    seeds = seeds_of(contents, ["content"], "item_at")
    contents, owners = contents.select("content", F.col("words").alias("item_words")), items.select("content", "item")
    texts = parts_of(documents.select(F.col(id).alias("doc"), F.col(text).alias("text")), "text", ["doc"], window)
    positions = items.agg(F.sum(F.size("words") - F.col("skipped"))).first()[0] or 0
    if positions * len(MASKS) <= broadcast_seeds:
        seeds, contents, owners = map(F.broadcast, (seeds, contents, owners))
        found = seeds_of(texts, ["doc", "first", "words"], "doc_at").join(seeds, "seed").join(contents, "content")
    else:
        texts = texts.withColumn("part", F.xxhash64("doc", "first", "words"))
        hits = seeds_of(texts, ["part"], "doc_at").join(seeds, "seed").drop("seed").distinct()
        found = hits.join(contents, "content").join(texts.dropDuplicates(["part"]), "part")
    found = found.withColumnRenamed("words", "doc_words")

    before = F.least(F.lit(window - SPAN), "doc_at", "item_at")
    doc_from, item_from = F.col("doc_at") - before, F.col("item_at") - before
    length = F.least(before + window, F.size("doc_words") - doc_from, F.size("item_words") - item_from)
    pairs = F.zip_with(F.slice("doc_words", doc_from + 1, length), F.slice("item_words", item_from + 1, length), lambda a, b: a == b)
    # A generator keeps the comparison out of the join, which then runs in
    # generated code and copies a text's words for hits only.
    compared = found.select("doc", "first", "content", F.inline(F.array(F.struct(doc_from.alias("doc_from"), before.alias("before"), pairs.alias("pairs")))))
    compared = compared.where(F.size(F.filter("pairs", lambda same: same)) >= least_words)
    # The number of equal words before each place.
    sums = F.transform(F.sequence(F.lit(0), F.size("pairs")), lambda end: F.size(F.filter(F.slice("pairs", F.lit(1), end), lambda same: same)))
    compared = compared.select("doc", "first", "content", "doc_from", "before", F.inline(F.array(F.struct(sums.alias("sums")))))

    def runs_from(start: Column) -> Column:
        ends = F.sequence(F.col("before") + SPAN, F.least(F.size("sums") - 1, start + window))
        return F.transform(ends, lambda end: F.struct(
            (F.get("sums", end) - F.get("sums", start)).alias("equal_words"), (start - end).alias("shorter"), (-start).alias("earlier")
        ))

    runs = F.flatten(F.transform(F.sequence(F.lit(0), F.col("before")), runs_from))
    enough = F.filter(runs, lambda r: (r["equal_words"] >= least_words) & (r["equal_words"] >= -least_equal * r["shorter"]))
    best = compared.select("doc", "content", (F.col("first") + F.col("doc_from")).alias("doc_from"), F.inline(F.array(F.struct(F.array_max(enough).alias("run"))))).where("run IS NOT NULL")
    real = best.select("doc", "content", (F.col("doc_from") - F.col("run.earlier")).alias("first_word"), "run.equal_words")
    longest = [F.min("first_word").alias("first_word"), F.max("equal_words").alias("equal_words")]
    real = real.groupBy("doc", "content").agg(*longest).join(owners, "content")
    return real.groupBy(F.col("doc").alias(id), F.col("item").alias(item)).agg(*longest)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that repeat no passage of the benchmark.  A row is judged by
    its own text, also where its id is null or belongs to other texts too."""
    row = F.xxhash64(F.col(id), F.col(text))
    found = benchmark_overlaps(documents.select(row.alias("_row"), text), benchmark, id="_row", text=text).select("_row").distinct()
    return documents.withColumn("_row", row).join(found, "_row", "left_anti").select(documents.columns)
