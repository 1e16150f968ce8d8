"""Training statistics of folds, compared with those of the training rows themselves."""

import math

import numpy as np
import pytest

from tessera.operators import scaling


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows in three parts, and one part (-1) that never trains; ``flat`` is constant outside part 2."""
    rng = np.random.default_rng(3)
    data = [(i, i % 4 - 1, int(rng.random() < 0.4), float(rng.normal(1e4, 3)), float(rng.integers(0, 4)), 7.0 if i % 4 != 3 else float(i))
            for i in range(400)]
    return spark.createDataFrame(data, "id long, part int, y int, x double, level double, flat double").cache()


def test_quantile_edges_of_counted_values(spark):
    counted = spark.createDataFrame([(0, "x", 1.0, 3), (0, "x", 5.0, 1), (0, "x", 9.0, 2)], "part int, feature string, value double, n long")
    edges = scaling.quantile_edges_of_values(counted, 2, ["part"], count_col="n").orderBy("edge_index").collect()
    assert [e.edge for e in edges] == [1.0, float(np.median([1, 1, 1, 5, 9, 9])), 9.0]
