"""Exact top-k search by integer inner product.

Rows are dealt into shards and queries into blocks.  One task multiplies one
block with one shard in tiles and keeps each query's best rows of the tile;
the lists of the shards are then merged in a tree, a few at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_TILE = 512
ROW_TILE = 8192
MERGED_AT_ONCE = 16


def _vectors(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order and their vectors, for each vector length.  An id
    that occurs again keeps the smallest of its vectors."""
    kept = sorted(zip(rows.column("id").to_pylist(), rows.column("vector").to_pylist()), reverse=True)
    by_length: dict[int, list] = {}
    for id, vector in sorted(dict(kept).items()):  # the last pair of an id is its smallest
        by_length.setdefault(len(vector), []).append((id, vector))
    return [(np.array([i for i, _ in v], np.int64), np.array([x for _, x in v], np.float64)) for v in by_length.values()]


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued vectors."""
    if not queries.shape[1]:
        return np.zeros((len(queries), len(rows)), np.int64)
    if np.abs(queries).max() * np.abs(rows).max() * queries.shape[1] < 2**53:
        return (queries @ rows.T).astype(np.int64)
    # Python's integers, for components beyond what doubles add up exactly.
    exact = [[int(x) for x in q] for q in queries], [[int(x) for x in r] for r in rows]
    limit = 2**63 - 1
    return np.array([[max(-limit, min(limit, sum(map(int.__mul__, q, r)))) for r in exact[1]] for q in exact[0]], np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ids ascend."""
    if len(ids) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        chosen = np.arange(len(ids))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))]


def _search_tile(rows: pa.Table, k: int) -> pa.Table:
    import pyarrow.compute as pc

    queries = {q[1].shape[1]: q for q in _vectors(rows.filter(rows.column("is_query")))}
    out: dict[str, list] = {"query_id": [], "shard": [], "best": []}
    shard = rows.column("shard")[0].as_py()
    for ids, vectors in _vectors(rows.filter(pc.invert(rows.column("is_query")))):
        query_ids, query_vectors = queries.get(vectors.shape[1], (np.empty(0, np.int64), None))
        for q in range(0, len(query_ids), QUERY_TILE):
            for r in range(0, len(ids), ROW_TILE):
                tile_ids = ids[r : r + ROW_TILE]
                tile = _products(query_vectors[q : q + QUERY_TILE], vectors[r : r + ROW_TILE])
                for query_id, scores in zip(query_ids[q : q + QUERY_TILE].tolist(), tile):
                    top = _best(tile_ids, scores, k + 1)  # one more, as the query itself may be among them
                    top = top[tile_ids[top] != query_id][:k]
                    out["query_id"].append(query_id)
                    out["shard"].append(shard)
                    out["best"].append([{"below": -int(scores[t]), "id": int(tile_ids[t])} for t in top])
    best = pa.list_(pa.struct([("below", pa.int64()), ("id", pa.int64())]))
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "shard": pa.array(out["shard"], pa.int64()), "best": pa.array(out["best"], best)})


def search_top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id: str = "vec_id", vector: str = "embedding",
    shard_rows: int = 32_768, query_rows: int = 8_192, least_shards: int = 32,
) -> DataFrame:
    """The k rows with the highest inner product for each row that is_query
    selects, among all rows with another id: query_id, rank, vec_id, score.

    A component x counts as floor(scale * x).  Vectors that are null, hold a
    null or non-finite component, or have a null id take no part; a vector is
    compared with those of its own length.  Ties go to the smaller id, and an id
    that occurs more than once counts once.  Scores beyond 64 bits are cut to
    that range.  Fewer than k other rows give fewer results.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id).cast("long").alias("id"),
        F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, query_blocks = max(least_shards, -(-total // shard_rows)), max(1, -(-asked // query_rows))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    own_shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    own_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    asking = rows.where("is_query").withColumn("block", own_block).withColumn("shard", every(shards))
    searched = rows.withColumn("is_query", F.lit(False)).withColumn("block", every(query_blocks)).withColumn("shard", own_shard)
    lists = asking.unionByName(searched).groupBy("shard", "block").applyInArrow(
        lambda tile: _search_tile(tile, k), "query_id long, shard long, best array<struct<below: long, id: long>>"
    )
    while True:
        shards = -(-shards // MERGED_AT_ONCE)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / MERGED_AT_ONCE).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.below")).alias("score")
    )
