"""Exact percentiles of uneven groups against numpy."""

import numpy as np

from coldline.operators.percentiles import exact_percentiles


def test_percentiles_of_any_group_are_exact(spark):
    rng = np.random.default_rng(5)
    groups = {"busy": rng.lognormal(3, 2, 4000), "few": rng.normal(size=3), "one": np.array([7.0]),
              "same": np.full(500, 2.5), "ties": rng.integers(0, 4, 300).astype(float), None: rng.random(50)}
    rows = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values]
                                 + [("busy", None), ("busy", float("nan")), ("none", None)], "k string, v double")
    shares = [0.0, 0.5, 0.95, 0.99, 1.0]
    for ranges in (2, 16, 512):
        found = {r.k: r.percentiles for r in exact_percentiles(rows, ["k"], "v", shares, ranges).collect()}
        assert set(found) == set(groups)
        for k, values in groups.items():
            assert np.allclose(found[k], np.quantile(values, shares), rtol=1e-12)
    everything = np.concatenate(list(groups.values()))
    assert np.allclose(exact_percentiles(rows, [], "v", shares).first().percentiles, np.quantile(everything, shares))
    assert exact_percentiles(rows.where("k = 'none'"), ["k"], "v", shares).count() == 0
