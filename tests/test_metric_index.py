"""Indexed nearest neighbours against a full comparison, on made-up points with many ties."""

import numpy as np
import pytest

from tessera.operators import knn, metric_index
from tessera.operators.distances import distance_matrix, exact_distance
from tessera.operators.metric_index import Groups, pack_groups


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(knn, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(knn, "QUERY_BLOCK", 25)
    monkeypatch.setattr(metric_index, "GROUP_ROWS", 12)


def made_up_points(seed, n):
    """Clusters, a grid with equal distances, and one point repeated so often that it fills several blocks."""
    rng = np.random.default_rng(seed)
    clusters = rng.normal(size=(8, 3))[rng.integers(8, size=n)] * 5 + rng.normal(scale=0.3, size=(n, 3))
    grid = rng.integers(0, 4, size=(n // 2, 3)).astype(float)
    return np.concatenate([clusters, grid, np.full((n // 2, 3), 2.0)])


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_same_rows_as_a_full_comparison(spark, small_blocks, metric):
    k, x, q = 7, made_up_points(1, 260), made_up_points(2, 40)
    rows = lambda m: [(f, i, int(i % 3), *map(float, m[i] * (1 + f))) for f in (0, 1) for i in range(len(m))]
    schema = "ctx int, id long, label int, a double, b double, c double"
    found = knn.knn_join(spark.createDataFrame(rows(q), schema), spark.createDataFrame(rows(x), schema), ["a", "b", "c"], k, metric, "id", "id", "label")
    got = {(r.ctx, r.query_id, r["rank"]): (r.train_id, r.distance, r.train_label) for r in found.collect()}
    expected = {}
    for f in (0, 1):
        for i, point in enumerate(q):
            distance = exact_distance(point * (1 + f) - x * (1 + f), metric)
            for rank, j in enumerate(np.lexsort((np.arange(len(x)), distance))[:k]):
                expected[f, i, rank + 1] = (j, distance[j], j % 3)
    assert got == expected


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_skipped_groups_hold_no_neighbour_and_most_are_skipped(metric):
    rng = np.random.default_rng(3)
    x, q = (rng.normal(size=(30, 4))[rng.integers(30, size=n)] * 8 + rng.normal(size=(n, 4)) for n in (3000, 200))
    pivots = x[:60]
    to_x = distance_matrix(x, pivots, metric)
    group, count = to_x.argmin(1), np.bincount(to_x.argmin(1), minlength=60)
    ends = [[f(to_x[group == g, g]) for g in range(60)] for f in (np.min, np.max)]
    groups = Groups(pivots, *map(np.array, ends), count, *pack_groups(pivots, count, 500))
    distance, to_q = distance_matrix(q, x, metric), distance_matrix(q, pivots, metric)
    radius = np.sort(distance, axis=1)[:, 4]
    possible = groups.possible(slice(None), to_q, to_q.min(1), radius)
    assert possible[np.nonzero(distance <= radius[:, None])[0], group[np.nonzero(distance <= radius[:, None])[1]]].all()
    assert possible.mean() < 0.3


def test_blocks_stay_bounded():
    rng = np.random.default_rng(4)
    count = np.append(rng.integers(0, 50, size=80), 1000)
    block, parts = pack_groups(rng.normal(size=(81, 2)), count, 100)
    assert parts[-1] == 10 and (parts[:-1] == 1).all()
    assert np.bincount(block[:-1], weights=count[:-1]).max() <= 100 and not np.isin(block[:-1], block[-1] + np.arange(10)).any()


def test_categories_keep_most_boxes_out_of_reach():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(20000, 2)), rng.integers(0, 3, size=(20000, 4))]).astype(float)
    cells = metric_index.Cells(x[::20])
    cell = cells.of(x)
    low, high = (np.array([f(x[cell == c], axis=0) for c in range(cells.number)]) for f in (np.min, np.max))
    for metric in ("euclidean", "manhattan"):
        distance, to_boxes = distance_matrix(x[:50], x, metric), metric_index.Boxes(low, high).distances(x[:50], metric)
        radius = metric_index.reach(x[:50], x, 5, metric)
        query, near = np.nonzero(distance <= radius[:, None])
        assert (np.bincount(query) >= 5).all() and (to_boxes[query, cell[near]] <= radius[query] + 1e-9).all()
        assert (to_boxes <= radius[:, None]).mean() < 0.1


def test_equal_candidates_do_not_pile_up(monkeypatch):
    monkeypatch.setattr(metric_index, "MOST_WAITING", 1000)
    x, ids = np.ones((5000, 2)), np.random.default_rng(6).permutation(5000)
    row, col, distance = metric_index.nearest_in_groups(np.ones((30, 2)), np.zeros(30), np.ones((30, 1), bool), ids, x, np.zeros(5000, int), 4, "manhattan")
    assert row.tolist() == [i for i in range(30) for _ in range(4)] and ids[col].tolist() == [0, 1, 2, 3] * 30 and not distance.any()


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_few_candidates_of_a_large_group_are_compared(monkeypatch, metric):
    x, q = (np.random.default_rng(seed).normal(size=(n, 3)) for seed, n in ((7, 20000), (8, 50)))
    distance, ids = distance_matrix(q, x, metric), np.arange(len(x))
    radius, compared = np.sort(distance, axis=1)[:, 4] * 1.1, []
    monkeypatch.setattr(metric_index, "distance_matrix", lambda a, b, *rest, **named: compared.append(len(a) * len(b)) or distance_matrix(a, b, *rest, **named))
    row, col, _ = metric_index.nearest_in_groups(q, radius, np.ones((50, 1), bool), ids, x, np.zeros(len(x), int), 5, metric)
    assert row.tolist() == [i for i in range(50) for _ in range(5)] and col.tolist() == np.argsort(distance, axis=1)[:, :5].ravel().tolist()
    assert sum(compared) < 0.1 * distance.size


def test_cuts_go_through_gaps_between_categories():
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.normal(size=(8000, 3)), rng.integers(0, 2, size=(8000, 4))])
    cell = metric_index.Cells(x, 600).of(x)
    for code in range(3, 7):
        assert all(len(np.unique(x[cell == c, code])) == 1 for c in np.unique(cell))


def test_no_box_in_reach_is_ruled_out_with_its_neighbours():
    x, q = made_up_points(10, 2000), made_up_points(11, 60)
    cells = metric_index.Cells(x)
    cell, none = cells.of(x), np.zeros(cells.number)
    boxes = metric_index.Boxes(*(np.array([f(x[cell == c], axis=0) for c in range(cells.number)]) for f in (np.min, np.max)))
    groups = Groups(none, none, none, np.bincount(cell), none, none)
    for metric in ("euclidean", "manhattan"):
        radius = np.append(np.inf, metric_index.reach(q, x, 5, metric)[1:])
        expected = groups.possible(slice(None), boxes.distances(q, metric), np.zeros(len(q)), radius)
        assert (metric_index.in_reach(groups, np.arange(cells.number), boxes, q, radius, metric) == expected).all()
