"""Whitening of made-up vectors, against numpy over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.whitening import whiten_vectors

VECTORS = "vec_id long, vector array<long>, n string"


def made_up_vectors(copies=40):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 900).astype(np.int64) + 100_000
    return np.concatenate([x, np.repeat(x[:1], copies, 0)])


def expected(x, fit, components):
    centred = fit - fit.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    return (x - fit.mean(0)) @ directions / np.sqrt(variances), variances / centred.var(0).sum()


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy(spark, weigh_copies):
    x = made_up_vectors()
    rows = [(i, v.tolist(), "old") for i, v in enumerate(x)]
    odd = [(900, None, "old"), (901, [1] * 11 + [None], "old")]
    found = whiten_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(4), components=5, weigh_copies=weigh_copies)
    table = found.orderBy("vec_id", "component").toPandas()
    assert list(table.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert table.vec_id.tolist() == np.repeat(np.arange(len(x)), 5).tolist()
    fit = x if weigh_copies else np.unique(x, axis=0)
    whitened, explained = expected(x, fit, 5)
    got = table.whitened.to_numpy().reshape(-1, 5)
    got *= np.sign((got * whitened).sum(0))
    assert np.allclose(got, whitened, atol=1e-9)
    assert np.allclose(table.explained[:5], explained) and table.identity_error.max() < 1e-9
    n, sums = len(fit), fit.sum(0).tolist()
    assert table.n.eq(n).all()
    assert table.deviation[::5].tolist() == [sum((n * a - s) ** 2 for a, s in zip(v.tolist(), sums)) for v in x]


def test_other_lengths_equal_rows_and_no_rows(spark):
    rows = [(1, [5, 5], ""), (2, [5, 5], ""), (3, [7], ""), (4, [9], ""), (5, [], ""), (None, [9], "")]
    docs = spark.createDataFrame(rows, VECTORS)
    found = {(r.vec_id, r.component): r for r in whiten_vectors(docs).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1), (None, 1)}
    assert found[1, 1].whitened == found[2, 2].explained == 0
    assert np.isclose(abs(found[3, 1].whitened), 2**0.5) and found[3, 1].explained == 1
    assert whiten_vectors(docs.limit(0)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    docs = spark.createDataFrame([(1, [2**40], ""), (2, [-(2**40)], "")], VECTORS)
    assert [r.deviation for r in whiten_vectors(docs, keep=["vec_id"]).where(F.col("component") == 1).collect()] == [None, None]
