"""Mixing sources to target weights.

A tree (such as domain, language, source) divides a token budget: each node
shares its budget among its children by weight, what a child can't supply goes
to its siblings, and only what no sibling can supply goes back up the tree.
Each leaf then fills its budget with whole passes over its documents and a
prefix of one more pass, each pass in its own seeded order.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.store import saved

# A draw has three digits of this many bits; one step fixes one digit of the prefix.
DIGIT_BITS = 12
DIGITS = 3

Path = tuple[str | None, ...]


def _weight(weights: Mapping[Path, float], path: Path) -> float:
    """The weight given for the path, or for its last part below any parent."""
    anywhere = ("*",) * (len(path) - 1) + path[-1:]
    return weights.get(path, weights.get(anywhere, 1.0))


def divide(budget: float, children: list[tuple[float, float]]) -> list[float]:
    """Divides a budget by weight among children (weight, capacity); what one
    can't take goes to the others."""
    given = [0.0] * len(children)
    open_ = [i for i, (weight, capacity) in enumerate(children) if weight > 0 and capacity > 0]
    while open_ and budget > 1e-9:
        total = sum(children[i][0] for i in open_)
        full = [i for i in open_ if budget * children[i][0] / total >= children[i][1]]
        for i in full or open_:
            given[i] = children[i][1] if full else budget * children[i][0] / total
        if not full:
            break
        budget -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def plan_budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], total: float, max_epochs: float) -> dict[Path, float]:
    """The token budget of each leaf.  A branch of weight 0 gets nothing."""

    def capacity(path: Path) -> float:
        if _weight(weights, path) <= 0 if path else False:
            return 0.0
        if path in supply:
            return supply[path] * max_epochs
        return sum(capacity(c) for c in children[path])

    children: dict[Path, list[Path]] = {}
    for leaf in sorted(supply, key=str):
        for depth in range(len(leaf)):
            below = children.setdefault(leaf[:depth], [])
            if leaf[: depth + 1] not in below:
                below.append(leaf[: depth + 1])
    budgets: dict[Path, float] = {}
    todo = [((), min(total, capacity(())))] if supply else []
    while todo:
        path, budget = todo.pop()
        if path in supply:
            budgets[path] = budget
            continue
        shares = divide(budget, [(_weight(weights, c), capacity(c)) for c in children[path]])
        todo += zip(children[path], shares)
    return budgets


def _draw(id: Column, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id.cast("string"), seed), 64 - DIGIT_BITS * DIGITS)


def mix_sources(
    documents: DataFrame, levels: list[str], weights: Mapping[Path, float], total_tokens: int | None = None,
    max_epochs: float = 4, seed: int = 1, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The documents of the mix, with `mix_tokens` (their words) and `mix_epoch`
    (the pass, from 0); a document occurs once for each pass that takes it.

    weights maps a path through the levels to its weight among its siblings, with
    "*" for any parent; a path without one has weight 1.  total_tokens is by
    default what the documents hold.  No leaf is used more than max_epochs times.
    A prefix ends before the document that would exceed the budget; documents
    with the same draw, such as repeated rows, are taken together.  Null levels
    form a leaf of their own, and texts without words are left out.
    """
    spark = documents.sparkSession
    leaf = F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in levels]))
    words = F.size(F.split(F.trim(F.regexp_replace(F.col(text), r"\s+", " ")), " "))
    tokens = F.when(F.length(F.trim(F.regexp_replace(F.col(text), r"\s+", " "))) > 0, words).otherwise(0)
    counted = saved(documents.select(F.col(id).alias("id"), leaf.alias("leaf"), tokens.alias("tokens")), "mix-sizes").where("tokens > 0")
    supplied = counted.groupBy(F.from_json("leaf", "array<string>").alias("path")).agg(F.sum("tokens").alias("n")).collect()  # the leaves
    supply = {tuple(r.path): r.n for r in supplied}
    budgets = plan_budgets(supply, weights, sum(supply.values()) if total_tokens is None else total_tokens, max_epochs)
    kinds = {"path": pa.list_(pa.string()), "passes": pa.int64(), "rest": pa.float64()}
    rows = [{"path": list(p), "passes": int(b // supply[p]), "rest": b % supply[p]} for p, b in budgets.items()]
    # From an Arrow table, whose size Spark knows when it plans the joins.
    plan = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(kinds.items())))
    plan = plan.select(F.to_json("path").alias("leaf"), "passes", "rest", F.lit(0).cast("long").alias("upto"))

    # Each step finds the digit in which a leaf's prefix ends, by the tokens of
    # each digit among the documents that share the digits found before.
    for step in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - step)
        drawn = counted.join(plan, "leaf").withColumn("draw", F.shiftright(_draw(F.col("id"), F.col("passes") + seed), shift))
        within = drawn.where(F.shiftright("draw", DIGIT_BITS) == F.col("upto")).groupBy("leaf", "draw").agg(F.sum("tokens").alias("n"))
        digits = within.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("draw", "n"))).alias("digits"))  # at most 4096
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("long").alias("at"))

        def add(found: Column, digit: Column) -> Column:
            total = found["sum"] + digit["n"]
            over = found["at"].isNull() & (total > F.col("rest"))
            return F.when(found["at"].isNotNull(), found).otherwise(
                F.struct(F.when(over, found["sum"]).otherwise(total).alias("sum"), F.when(over, digit["draw"]).alias("at"))
            )

        base = F.shiftleft("upto", DIGIT_BITS)
        ended = plan.join(digits, "leaf", "left").withColumn("found", F.aggregate(F.coalesce("digits", F.array().cast("array<struct<draw:bigint,n:bigint>>")), start, add))
        ended = ended.select("leaf", "passes", (F.col("rest") - F.col("found.sum")).alias("rest"), F.coalesce("found.at", base + (1 << DIGIT_BITS) - 1).alias("upto"))
        plan = spark.createDataFrame(ended.toArrow())  # a row for each leaf

    kept = [c for c in documents.columns if c not in ("mix_tokens", "mix_epoch", "mix_leaf", "mix_passes", "mix_upto")]
    plan = plan.select(F.col("leaf").alias("mix_leaf"), F.col("passes").alias("mix_passes"), F.col("upto").alias("mix_upto"))
    times = F.col("mix_passes") + F.when(_draw(F.col(id), F.col("mix_passes") + seed) < F.col("mix_upto"), 1).otherwise(0)
    chosen = documents.select(*[F.col(f"`{c}`") for c in kept], tokens.alias("mix_tokens"), leaf.alias("mix_leaf")).where("mix_tokens > 0")
    chosen = chosen.join(plan, "mix_leaf").withColumn("mix_times", times).where("mix_times > 0")
    return chosen.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mix_times") - 1))).select(
        *[F.col(f"`{c}`") for c in kept], "mix_tokens", "mix_epoch"
    )
