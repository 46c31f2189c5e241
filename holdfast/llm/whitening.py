"""Whitening of integer vectors: projections on their principal components, scaled
so that all have variance one and none correlates with another.

Rows with the same vector are grouped first.  The covariance is fitted to the
distinct vectors, each weighted with its number of rows, and each distinct vector
is whitened once; rows read their result by a hash of their vector.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.store import saved

# A component with less than this share of the largest variance has none but
# rounding errors.
NO_VARIANCE = 1e-12


class Fit(NamedTuple):
    """The whitening of vectors of one length."""

    n: int
    sums: np.ndarray
    centre: np.ndarray  # the mean, rounded to whole numbers
    components: np.ndarray  # one per column, scaled to variance one
    explained: np.ndarray


def _vectors(batch: pa.RecordBatch, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows with each length of vector, and their vectors as a matrix."""
    column = batch.column(name)
    lengths, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    for length in np.unique(lengths).tolist():
        values = flat if (lengths == length).all() else flat[np.repeat(lengths == length, lengths)]
        rows = np.flatnonzero(lengths == length)
        yield rows, values.reshape(len(rows), length)


def _products(vectors: DataFrame, centres: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """For each length of vector, the weighted sum of [y, 1]' [y, 1] over the
    vectors y less their centre, or without centres only its last row: the sums
    and the total weight.

    Sums of whole numbers below 2**53 are exact, whatever their order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for rows, x in _vectors(batch, "vector"):
                y = np.ones((len(rows), x.shape[1] + 1))
                y[:, :-1] = x if centres is None else x - centres[x.shape[1]]
                left = y[:, -1:] if centres is None else y
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + (left * weights[rows, None]).T @ y
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": np.full(len(total), length), "i": np.arange(len(total)), "sums": list(total),
            })

    sums = vectors.select("vector", F.col("weight").cast("double").alias("weight")).mapInArrow(run, "length long, i long, sums array<double>")
    entries = sums.select("length", "i", F.posexplode("sums").alias("j", "sum")).groupBy("length", "i", "j").agg(F.sum("sum").alias("sum"))
    found: dict[int, np.ndarray] = {}
    for length, of_length in entries.toPandas().groupby("length"):
        found[length] = np.zeros((of_length.i.max() + 1, length + 1))
        found[length][of_length.i, of_length.j] = of_length["sum"]
    return found


def _covariance(products: np.ndarray) -> np.ndarray:
    """From _products around centres that are close to the means."""
    n, shift = products[-1, -1], products[-1, :-1] / products[-1, -1]
    return products[:-1, :-1] / n - np.outer(shift, shift)


def _fit(vectors: DataFrame, components: int) -> dict[int, Fit]:
    totals = _products(vectors)
    centres = {length: np.rint(t[0, :-1] / t[0, -1]) for length, t in totals.items()}
    fits = {}
    for length, products in _products(vectors, centres).items():
        covariance = _covariance(products)
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        varied = variances > NO_VARIANCE * max(variances.max(initial=0), 1e-300)
        scaled = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1)), 0)
        explained = np.where(varied, variances, 0) / max(np.trace(covariance), 1e-300)
        total = totals[length][0]
        fits[length] = Fit(int(total[-1]), total[:-1].astype(np.int64), centres[length], scaled, explained)
    return fits


def _deviations(x: np.ndarray, fit: Fit) -> list[int | None]:
    """Sums of (n * x - sums)**2, exact; None beyond 64 bits."""
    apart = fit.n * x - fit.sums
    if (np.square(apart, dtype=np.float64).sum(1) < 2**62).all():
        return np.square(apart).sum(1).tolist()
    exact = [sum(a * a for a in row) for row in apart.tolist()]
    return [e if e < 2**63 else None for e in exact]


def _whiten(fits: dict[int, Fit]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _vectors(batch, "vector"):
                fit = fits[x.shape[1]]
                mean = fit.sums / fit.n - fit.centre
                whitened = (x - fit.centre - mean) @ fit.components
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[chosen.column(c) for c in ("hash", "hash2", "weight")],
                        pa.array(np.full(len(rows), fit.n)), pa.array(_deviations(x, fit), pa.int64()),
                        pa.array(list(whitened), pa.list_(pa.float64())), pa.array([fit.explained] * len(rows), pa.list_(pa.float64())),
                    ],
                    names=["hash", "hash2", "weight", "n", "deviation", "vector", "explained"],
                )

    return run


def whiten_vectors(
    rows: DataFrame, vector: str = "vector", components: int = 8, weigh_copies: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Whitens vectors of whole numbers (array<long>).  One row per row and
    component, of which there are as many as asked for or as the vector is long:
    the columns in keep (all but the vector unless given), component (from 1, by
    falling variance), n and deviation (the vectors of the fit, and the sum of
    (n * x - sums)**2 over a vector's entries), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry by
    which the covariance of all whitened vectors differs from the identity).

    Rows whose vector is null or holds a null are left out.  A repeated vector
    counts in the fit as often as it occurs, or once without weigh_copies.
    Vectors of different lengths are fitted apart.  A component without variance
    gives whitened and explained 0 and is left out of identity_error.  A deviation
    beyond 64 bits is null.  A new column replaces an older one of its name, and
    an empty table gives no rows.
    """
    new = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in (rows.columns if keep is None else keep) if c not in new and (keep is not None or c != vector)]
    x = F.col(f"`{vector}`").cast("array<long>")
    usable = rows.where(F.coalesce(F.forall(x, lambda e: e.isNotNull()), F.lit(False)))
    hashes = [F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("hash2")]
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = saved(usable.select(x.alias("vector")).groupBy("vector").agg(weight.alias("weight")), "vectors")

    fits = _fit(distinct, components)
    whitened = saved(
        distinct.select("vector", "weight", *hashes).mapInArrow(
            _whiten(fits), "hash long, hash2 long, weight long, n long, deviation long, vector array<double>, explained array<double>"
        ),
        "whitened",
    )
    error = 0.0
    by_length = {len(f.explained): np.zeros(len(f.explained)) for f in fits.values()}
    for length, products in _products(whitened, by_length).items():
        covariance = _covariance(products)
        error = max(error, np.abs(covariance - np.diag(np.diag(covariance) > 0.5)).max(initial=0))

    columns = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.lit(None)
    asking = usable.select(columns.alias("row"), x.alias("vector")).select("row", *hashes)
    results = whitened.select("hash", "hash2", "n", "deviation", F.arrays_zip(F.col("vector").alias("w"), F.col("explained").alias("e")).alias("all"))
    return asking.join(results, ["hash", "hash2"]).select("row", "n", "deviation", F.posexplode("all").alias("at", "one")).select(
        *[F.col(f"row.`{c}`") for c in kept],
        (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("one").getField("w").alias("whitened"), F.col("one").getField("e").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
