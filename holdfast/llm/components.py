"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), each linked node with the smallest node it reaches:
    (node, component); a component's smallest node itself has no row.

    In each round every node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones, until each component is a star.  The
    links stay in tables, and a node with many links is spread by the joins.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    last = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        stars = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        passed = stars.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(passed.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == last:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        last = now
