"""Whitening against numpy on small vectors made up for these tests."""

import numpy as np
import pytest

from coldline.llm.whitening import Whitener, block_products, whiten_embeddings

COLUMNS = "vec_id long, embedding array<float>, label int"


def embeddings(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, 0) for i, v in enumerate(vectors)], COLUMNS)


@pytest.mark.parametrize("shape, reach", [((1, 3), 5), ((63, 2), 1), ((200, 7), 900), ((64, 4), 1 << 40)])
def test_products_counted_on_bits_are_exact(shape, reach):
    block = np.random.default_rng(1).integers(-reach, reach + 1, shape)
    exact = block.astype(object)
    sums, products = block_products(block)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32).tolist()
    given = embeddings(spark, vectors + vectors[:40] * 3)
    odd = embeddings(spark, [None, [], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5, [1.0]], 900)
    rows = whiten_embeddings(spark, given.unionByName(odd)).toPandas()

    x = np.floor(np.array(vectors, float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(rows) == 420 * 4 and set(rows.n) == {n} and rows.identity_error.max() < 1e-9
    for k in range(1, 5):
        got = rows[rows.component == k].set_index("vec_id").loc[range(300)]
        assert got.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        expected = (x - sums / n) @ components[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * got.whitened.iloc[0])
        assert np.allclose(got.whitened * sign, expected) and np.allclose(got.explained, values[-k] / values.sum())


def test_no_vectors_and_no_variance(spark):
    assert whiten_embeddings(spark, embeddings(spark, [])).count() == 0
    assert whiten_embeddings(spark, embeddings(spark, [None])).count() == 0
    rows = whiten_embeddings(spark, embeddings(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(1, 0, 0.0, 0.0, 0.0)] * 6


def test_deviations_beyond_64_bits_are_exact():
    whitener = Whitener(1 << 30, [3, 5], np.eye(2), [0.5, 0.5], 0.0)
    x = np.array([[1 << 20, -7]])
    assert whitener.deviations(x).tolist() == [[(1 << 50) - 3, -7 * (1 << 30) - 5]]
