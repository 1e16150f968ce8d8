"""Exact nearest neighbours with an index of candidates in boxes.

Comparing every query with every candidate is quadratic.  Here candidates are grouped into
cells, which halve a bounded sample of them along one feature after the other, preferably
where the halves lie apart, and whole cells are skipped:

* per cell, the smallest and the largest value of each feature make up its box, and
  cells that were cut apart last share a block of bounded size;
* each query is compared with candidates in and around its own cell, which bounds the distance
  of its k-th neighbour;
* a nearer candidate can only be in a box within that bound.  The query travels to the blocks
  of such boxes alone;
* inside a block, cells are cut further into leaves with boxes of their own, and a query is
  compared with the candidates of those leaves alone that are within the bound.

Boxes suit features with few values, such as category codes: cells on either side of a cut
are then a whole step apart.  Nothing is estimated: ties at the k-th distance go to the lower
key, as in a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.distances import distance_matrix, exact_distance, screen_margin
from tessera.session import new_run_dir, write_table

#: Candidates to a cell, as long as there aren't too many cells for every task to know.
GROUP_ROWS = 160
MOST_CELLS = 4096
#: Sampled candidates to a cell.
SAMPLED = 8
#: Neighbouring cells that are ruled out together.
RUN = 16
#: Candidates to a leaf.
LEAF_ROWS = 128
#: Candidates in and around a query's own cell that bound the distance of its k-th neighbour.
FIRST_ROWS = 2048
#: How much more a gap between the halves of a cut counts than the spread of its feature.
GAP_WEIGHT = 10
#: Rows that choose a cut.
CHOOSING = 1000
#: Pairs within reach that a task holds before it drops all but each query's nearest.
MOST_WAITING = 4_000_000
#: Most tasks to a search; each handles its blocks one after the other.
MOST_TASKS = 2000


@dataclass
class Groups:
    """Groups of one context's candidates, each around a pivot or in a box."""

    pivots: np.ndarray
    near: np.ndarray  # smallest and largest distance of a group's candidates to its pivot; 0 for boxes
    far: np.ndarray
    count: np.ndarray
    block: np.ndarray  # first block of each group, and how many blocks it fills
    parts: np.ndarray

    def possible(self, of: np.ndarray | slice, to_pivots: np.ndarray, nearest: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Whether the groups ``of`` may hold a candidate within ``radius`` of each query.

        ``to_pivots`` are the distances to their pivots or boxes, ``nearest`` those to the
        nearest pivot of all, or 0 for boxes.
        """
        near, far = self.near[of], self.far[of]
        least = np.maximum(np.maximum(to_pivots - far, near - to_pivots), (to_pivots - nearest[:, None]) / 2)
        return (self.count[of] > 0) & (least <= radius[:, None] + 1e-9 * to_pivots + 1e-12)


@dataclass
class Boxes:
    """Smallest and largest value of every feature, a row for each box."""

    low: np.ndarray
    high: np.ndarray

    def distances(self, x: np.ndarray, metric: str) -> np.ndarray:
        """Of all rows of ``x`` to all boxes; 0 inside."""
        out, low, high = np.zeros((len(x), len(self.low))), np.ascontiguousarray(self.low.T), np.ascontiguousarray(self.high.T)
        step = max(16, (1 << 14) // max(len(self.low), 1))  # few values at once stay in cache
        gap, above = np.empty((step, len(self.low))), np.empty((step, len(self.low)))
        for at in range(0, len(x), step):
            part, total = x[at:at + step], out[at:at + step]
            g, a = gap[:len(part)], above[:len(part)]
            for j in range(x.shape[1]):
                np.subtract(low[j], part[:, j:j + 1], out=g)
                np.subtract(part[:, j:j + 1], high[j], out=a)
                np.maximum(g, a, out=g)
                np.maximum(g, 0, out=g)
                total += np.square(g, out=g) if metric == "euclidean" else g
        return np.sqrt(out, out=out) if metric == "euclidean" else out


def best_cut(rows: np.ndarray) -> tuple[int, float] | None:
    """The feature, and its last value on the lower side, at which to halve ``rows``; None if they seem equal.

    A cut through a gap, such as between two category codes, keeps queries on either side
    away from the other one.  Without gaps the feature with the widest spread is cut.
    """
    rows = rows[::max(1, len(rows) // CHOOSING)]
    ordered, n, feature = np.sort(rows, axis=0), len(rows), np.arange(rows.shape[1])
    middle = ordered[(n - 1) // 2]
    lower = (rows <= middle).sum(axis=0)
    lower = np.where(lower == n, (rows < middle).sum(axis=0), lower)
    gap = ordered[np.minimum(lower, n - 1), feature] - ordered[np.maximum(lower, 1) - 1, feature]
    worth = np.where(lower > 0, GAP_WEIGHT * gap * np.minimum(lower, n - lower) / n + rows.std(axis=0), 0)
    best = int(worth.argmax())
    return (best, float(ordered[lower[best] - 1, best])) if worth[best] > 0 else None


class Cells:
    """Cuts that halve sampled rows until ``most`` or equal ones are left."""

    def __init__(self, sample: np.ndarray, most: int = SAMPLED):
        feature, cut, child, cell = [-1], [0.0], [0], [0]
        todo, self.number = [(0, sample)], 0
        while todo:
            node, rows = todo.pop()
            found = best_cut(rows) if len(rows) > most else None
            if found is None:
                cell[node] = self.number
                self.number += 1
                continue
            feature[node], cut[node], child[node] = *found, len(feature)
            left = rows[:, found[0]] <= found[1]
            todo += [(len(feature), rows[left]), (len(feature) + 1, rows[~left])]
            for values_of, empty in ((feature, -1), (cut, 0.0), (child, 0), (cell, 0)):
                values_of += [empty, empty]
        self.feature, self.cut, self.child, self.cell = map(np.array, (feature, cut, child, cell))

    def of(self, x: np.ndarray) -> np.ndarray:
        """The number of each row's cell."""
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        while (inner := self.feature[node] >= 0).any():
            above = x[row, self.feature[node]] > self.cut[node]
            node = np.where(inner, self.child[node] + above, node)
        return self.cell[node]


def in_reach(groups: Groups, of: np.ndarray, boxes: Boxes, x: np.ndarray, radius: np.ndarray, metric: str) -> np.ndarray:
    """Whether the groups ``of``, in ``boxes``, may hold a candidate within ``radius`` of each row of ``x``.

    Neighbouring boxes are first ruled out together.
    """
    out, starts = np.zeros((len(x), len(of)), bool), np.arange(0, len(of), RUN)
    around = Boxes(np.minimum.reduceat(boxes.low, starts), np.maximum.reduceat(boxes.high, starts))
    near_run = around.distances(x, metric) <= radius[:, None] * (1 + 1e-6) + 1e-9
    for at, near in zip(starts, near_run.T):
        own, rows = slice(at, at + RUN), np.flatnonzero(near)
        distance = Boxes(boxes.low[own], boxes.high[own]).distances(x[rows], metric)
        out[rows, own] = groups.possible(of[own], distance, np.zeros(len(rows)), radius[rows])
    return out


def pack_groups(pivots: np.ndarray, count: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First block of each group and the number of blocks it fills, with about ``most`` rows to a block.

    Groups are halved along the feature in which their pivots differ the most until each
    half fits; a group that is too large for one block is spread over several.
    """
    block, parts = np.zeros(len(count), np.int64), np.maximum(-(-count // most), 1)
    todo, used = [np.arange(len(count))], 0
    while todo:
        groups = todo.pop()
        if len(groups) > 1 and count[groups].sum() > most:
            wide = np.ptp(pivots[groups], axis=0).argmax()
            groups = groups[np.argsort(pivots[groups, wide], kind="stable")]
            half = int(np.clip(np.searchsorted(np.cumsum(count[groups]), count[groups].sum() / 2), 1, len(groups) - 1))
            todo += [groups[half:], groups[:half]]
        else:
            block[groups] = used
            used += int(parts[groups].max())
    return block, parts


def nearest_in_groups(q_x: np.ndarray, radius: np.ndarray, looked_at: np.ndarray, c_ids: np.ndarray, c_x: np.ndarray,
                      c_group: np.ndarray, k: int, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest candidates within ``radius``, of the groups that it looks at.

    Returns positions of queries and candidates, and distances.  ``c_group`` must be sorted;
    ``looked_at`` has a column for each group.  Groups are cut into leaves, and leaves out of
    reach are skipped.  Distances are screened in float32; those that rounding can't rule out
    are computed again.
    """
    def nearest(row: np.ndarray, col: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((c_ids[col], distance, row))
        row, col, distance = row[order], col[order], distance[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[keep], col[keep], distance[keep]

    found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    q32, c32 = q_x.astype(np.float32), c_x.astype(np.float32)
    margin = screen_margin(q_x, c_x, metric)
    reach = radius ** 2 if metric == "euclidean" else radius
    limit = (reach * (1 + 1e-12) + margin).astype(np.float32)
    limit = np.nextafter(limit, np.float32(np.inf))
    edges = np.append(np.flatnonzero(np.append(True, np.diff(c_group) > 0)), len(c_group))
    for a, b in zip(edges, edges[1:]):
        lookers = np.flatnonzero(looked_at[:, c_group[a]])
        if not len(lookers):
            continue
        leaf = Cells(c_x[a:b], LEAF_ROWS).of(c_x[a:b])
        order = np.argsort(leaf, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(leaf[order]) > 0))
        boxes = Boxes(*(f.reduceat(c_x[a + order], starts) for f in (np.minimum, np.maximum)))
        near_box = np.concatenate([boxes.distances(q_x[q], metric) <= radius[q, None] * (1 + 1e-9) + 1e-12 for q in np.array_split(lookers, len(lookers) * len(starts) // MOST_WAITING + 1)])
        for number, rows in enumerate(np.split(a + order, starts[1:])):
            near_leaf = lookers[near_box[:, number]]
            for at in range(0, len(near_leaf), 1024):
                q = near_leaf[at:at + 1024]
                for c in np.split(rows, range(1024, len(rows), 1024)):
                    j, i = np.nonzero(distance_matrix(c32[c], q32[q], metric, root=False) <= limit[q])
                    exact = exact_distance(q_x[q[i]] - c_x[c[j]], metric)
                    near = exact <= radius[q[i]]
                    found.append((q[i[near]], c[j[near]], exact[near]))
                    waiting += int(near.sum())
                    if waiting > MOST_WAITING:
                        found, waiting = [nearest(*map(np.concatenate, zip(*found)))], 0
    return nearest(*map(np.concatenate, zip(*found)))


def reach(q_x: np.ndarray, c_x: np.ndarray, k: int, metric: str) -> np.ndarray:
    """For each query a distance within which ``k`` of the candidates lie; infinite if there are fewer."""
    out = np.full(len(q_x), np.inf)
    if len(c_x) >= k:
        q32, c32 = q_x.astype(np.float32), np.asfortranarray(c_x, np.float32)
        for at in range(0, len(q_x), 16):  # few rows at once stay in cache
            screened = distance_matrix(q32[at:at + 16], c32, metric, root=False)
            out[at:at + 16] = np.partition(screened, k - 1, axis=1)[:, k - 1]
        out += screen_margin(q_x, c_x, metric)
    return np.sqrt(out) if metric == "euclidean" else out


def reach_from(home: np.ndarray, q_x: np.ndarray, c_x: np.ndarray, c_group: np.ndarray, boxes: Boxes, k: int, metric: str) -> np.ndarray:
    """The same as ``reach``, from candidates in the boxes nearest to the queries of each group.

    ``c_group`` must be sorted and number the ``boxes``.
    """
    out, rows = np.full(len(q_x), np.inf), min(max(FIRST_ROWS, k), len(c_x))
    start = np.searchsorted(c_group, np.arange(len(boxes.low) + 1))
    order = np.argsort(home, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        if len(own):
            near = np.argsort(boxes.distances(q_x[own].mean(axis=0, keepdims=True), metric)[0], kind="stable")
            near = near[:np.searchsorted(np.cumsum(np.diff(start)[near]), rows) + 1]
            first = np.concatenate([np.arange(start[g], start[g + 1]) for g in near])[:rows]
            out[own] = reach(q_x[own], c_x[first], k, metric)
    return out


def indexed_neighbours(queries: DataFrame, candidates: DataFrame, x_cols: list[str], k: int, metric: str, sizes: dict[Any, int],
                       query_block: int, candidate_block: int) -> DataFrame:
    """(ctx, query_id, train_id, distance, train_label): at most ``k`` rows of each query from
    every block it visited, its k nearest candidates among them.

    ``queries`` has ctx, id and ``x_cols``; ``candidates`` also lab.  ``sizes`` are the numbers
    of candidates per context, each at least ``k``.  At most ``candidate_block`` candidates meet
    queries at once: about ``query_block`` of them, or more if there are many queries.
    """
    spark = queries.sparkSession
    folder = new_run_dir(spark, "nearest_neighbours")
    cells = {ctx: Cells(_sample(candidates.where(F.col("ctx").eqNullSafe(F.lit(ctx))), x_cols, n)) for ctx, n in sizes.items()}

    def with_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for ctx, same in rows.groupby("ctx"):
                yield same.assign(grp=cells[ctx].of(_matrix(same, x_cols)).astype("int32"))

    grouped = write_table(candidates.mapInPandas(with_group, T.StructType([*candidates.schema.fields, T.StructField("grp", T.IntegerType())])), f"{folder}/candidates")
    # One row per cell and context.
    limits = [f(c).alias(f"{name}{c}") for name, f in (("low", F.min), ("high", F.max)) for c in x_cols]
    stats = grouped.groupBy("ctx", "grp").agg(F.count(F.lit(1)).alias("n"), *limits).toPandas()
    index: dict[Any, tuple[Groups, Boxes]] = {}
    for ctx in sizes:
        own = stats[stats["ctx"] == ctx].set_index("grp").reindex(range(cells[ctx].number))
        count, none = own["n"].fillna(0).to_numpy(np.int64), np.zeros(len(own))
        low, high = own[[f"low{c}" for c in x_cols]].fillna(np.inf).to_numpy(float), own[[f"high{c}" for c in x_cols]].fillna(-np.inf).to_numpy(float)
        middle = np.where(count[:, None] > 0, np.nan_to_num(low) / 2 + np.nan_to_num(high) / 2, 0)
        # Cells are numbered in the order of their cuts, so neighbouring numbers lie close together.
        groups = Groups(middle, none, none, count, *pack_groups(np.arange(len(count))[:, None], count, candidate_block))
        index[ctx] = groups, Boxes(low, high)
    places = spark.createDataFrame([(ctx, g, int(i.block[g]), int(i.parts[g])) for ctx, (i, _) in index.items() for g in range(len(i.count))],
                                   T.StructType([candidates.schema["ctx"], *T._parse_datatype_string("grp int, first long, parts long").fields]))
    placed = (grouped.join(F.broadcast(places), ["ctx", "grp"])
              .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).drop("first", "parts"))

    n_blocks = {ctx: int((groups.block + groups.parts).max()) for ctx, (groups, _) in index.items()}

    def visits(first_look: bool):
        """Queries with each block they visit: that of their own cell, or all that may hold a neighbour."""
        def go(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for at in range(0, len(rows), 2048):
                    for ctx, same in rows.iloc[at:at + 2048].groupby("ctx"):
                        groups, boxes = index[ctx]
                        if first_look:
                            home = cells[ctx].of(_matrix(same, x_cols))
                            yield same.assign(block=groups.block[home] + same["id"].to_numpy() % groups.parts[home], radius=np.inf)
                            continue
                        row, cell = np.nonzero(in_reach(groups, np.arange(len(groups.count)), boxes, _matrix(same, x_cols), same["radius"].to_numpy(), metric))
                        part = np.repeat(np.arange(len(row)), groups.parts[cell])
                        block = groups.block[cell][part] + np.arange(len(part)) - np.searchsorted(part, part)
                        row, block = np.divmod(np.unique(row[part] * n_blocks[ctx] + block), n_blocks[ctx])
                        yield same.iloc[row].assign(block=block)
        return go

    def compare(first_look: bool):
        def go(rows: pd.DataFrame) -> pd.DataFrame:
            asked, known = rows[rows["grp"].isna()], rows[rows["grp"].notna()].sort_values(["grp", "id"])
            if known.empty:  # one part of a cell that fills several blocks
                return asked[["ctx", "id", *x_cols, "radius"]] if first_look else pd.DataFrame(columns=result.names)
            ctx, c_x = rows["ctx"].iloc[0], _matrix(known, x_cols)
            groups, boxes = index[ctx]
            home = cells[ctx].of(_matrix(asked, x_cols))
            order = np.argsort(home, kind="stable")  # similar queries next to each other
            asked, home = asked.iloc[order], home[order]
            q_x, radius = _matrix(asked, x_cols), asked["radius"].to_numpy()
            present, c_group = np.unique(known["grp"].to_numpy(np.int64), return_inverse=True)
            own = Boxes(boxes.low[present], boxes.high[present])
            if first_look:
                return asked[["ctx", "id", *x_cols]].assign(radius=reach_from(home, q_x, c_x, c_group, own, k, metric))
            looked_at = in_reach(groups, present, own, q_x, radius, metric)
            row, col, distance = nearest_in_groups(q_x, radius, looked_at, known["id"].to_numpy(), c_x, c_group, k, metric)
            return pd.DataFrame({"ctx": ctx, "query_id": asked["id"].to_numpy()[row], "train_id": known["id"].to_numpy()[col],
                                 "distance": distance, "train_label": known["lab"].to_numpy(np.int32)[col]})
        return go

    def search(asked: DataFrame, first_look: bool, schema: T.StructType) -> DataFrame:
        """Meets queries and candidates by block; blocks with many queries are handled in parts."""
        base = T.StructType([*(f for f in asked.schema.fields if f.name != "radius"), *T._parse_datatype_string("block long, radius double").fields])
        asked = write_table(asked.mapInPandas(visits(first_look), base), f"{folder}/visits-{int(first_look)}")
        # Candidates travel once for each part: larger parts, as long as there are several for every core.
        cores = spark.sparkContext.defaultParallelism
        at_once = min(max(query_block // 4, asked.count() // (8 * cores)), max(query_block, candidate_block // 2))
        fans = asked.groupBy("ctx", "block").agg(F.ceil(F.count(F.lit(1)) / at_once).alias("fan")).cache()
        n_meetings = fans.agg(F.sum("fan")).first()[0] or 1
        q = asked.join(F.broadcast(fans), ["ctx", "block"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("fan"))).drop("fan")
        c = placed.join(F.broadcast(fans), ["ctx", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("fan") - 1))).drop("fan")
        # Few rows, but much work to each of them: adaptive execution would pack them into a few tasks.
        n_tasks = min(max(4 * n_meetings, 4 * cores), MOST_TASKS)
        return q.unionByName(c, allowMissingColumns=True).repartition(n_tasks, "ctx", "block", "part").groupBy("ctx", "block", "part").applyInPandas(compare(first_look), schema)

    result = T.StructType([queries.schema["ctx"], *T._parse_datatype_string("query_id long, train_id long, distance double, train_label int").fields])
    near = search(queries, True, T.StructType([*(queries.schema[c] for c in ("ctx", "id", *x_cols)), T.StructField("radius", T.DoubleType())]))
    return search(near, False, result)


def _matrix(rows: pd.DataFrame, x_cols: list[str]) -> np.ndarray:
    x = rows[x_cols].to_numpy(np.float64)
    if np.isnan(x).any():
        raise ValueError("missing values in the features of a nearest-neighbour search")
    return x


def _sample(candidates: DataFrame, x_cols: list[str], size: int) -> np.ndarray:
    """A repeatable sample of candidates, bounded whatever their number, from which cells are cut."""
    share = min(1.0, SAMPLED * min(1 / GROUP_ROWS, MOST_CELLS / size))
    drawn = candidates.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30))).select(*x_cols).toPandas()
    return _matrix(drawn, x_cols) if len(drawn) else np.zeros((1, len(x_cols)))
