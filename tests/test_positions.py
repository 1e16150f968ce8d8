"""Global positions, running sums, ordered folds and listed confusion matrices on made-up rows."""

import random

import numpy as np
import pytest

from tessera.operators.metrics import listed_confusion
from tessera.operators.positions import with_positions, with_running_sums
from tessera.operators.split import ordered_folds


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, rng.randrange(9)]), "x") for i in range(203)]
    return rows, spark.createDataFrame(rows, "id long, value int, position string").repartition(7)


def test_positions_follow_the_order(numbers):
    rows, df = numbers
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    got = {r.id: r.position for r in with_positions(df, "value", "id").collect()}
    assert got == {r[0]: i for i, r in enumerate(order)}
    assert with_positions(df.limit(0), "value").count() == 0


def test_ordered_folds_are_those_of_array_split(numbers):
    rows, df = numbers
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    expected = {r[0]: fold for fold, part in enumerate(np.array_split(np.arange(len(rows)), 5)) for r in (order[i] for i in part)}
    assert {r.id: r.fold for r in ordered_folds(df, "value", "id").collect()} == expected


def test_running_sums_over_ranges(spark):
    rows = [(k, float(v), v % 4) for k in "ab" for v in range(150 if k == "a" else 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges for one key
    try:
        got = with_running_sums(spark.createDataFrame(rows, "k string, v double, n int"), ["k"], "v", ["n"], "following").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.k, r.v, r.n, r.following) for r in got if r.k == "a") == [
        ("a", float(v), sum(x % 4 for x in range(v + 1)), float(v + 1) if v < 149 else None) for v in range(150)]
    assert [(r.n, r.following) for r in got if r.k == "b"] == [(0, None)]


def test_confusion_over_a_list_of_labels(spark):
    rows = [(1, 2, 1), (1, 2, 1), (1, 1, 1), (1, 0, 2), (1, 2, None), (2, 0, 0)]
    got = [tuple(r) for r in listed_confusion(spark.createDataFrame(rows, "run int, label int, prediction int"), ["run"], [2, 1]).collect()]
    assert sorted(got) == [(1, 0, 2, 0, 2), (1, 1, 1, 0, 1), (2, 0, 2, 0, 0), (2, 1, 1, 0, 0)]
