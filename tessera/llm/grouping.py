"""Shared steps of similarity joins over nodes, which stand for all rows with equal content.

Rows that meet in a bucket are compared with pivots and linked into candidate groups;
inside a group all pairs are compared exactly, in cells of bounded size.  Per node only
a number of links and one edge leave a cell, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

#: Nodes of a group that are compared in one cell with those of another block.
BLOCK = 1024

Likeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_to_pivots(path: np.ndarray, node: np.ndarray, content: np.ndarray, likeness: Likeness, absorb: float, link: float,
                   state: dict) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, pivot) of rows sorted by path.

    The first row of a path is a pivot.  Rows at least ``absorb`` like it are done, the
    first of the others is the next pivot.  Rows at least ``link`` like a pivot are
    linked to it.  ``state`` keeps the pivots of a path that goes on in the next batch.
    """
    out, left = [(node[:0], node[:0])], np.arange(len(path))
    if not len(path):
        return out[0]

    def compare(rows: np.ndarray, pivot_node: np.ndarray, pivot_content: np.ndarray) -> np.ndarray:
        alike = likeness(content[rows], pivot_content)
        linked = (alike >= link) & (node[rows] != pivot_node)
        out.append((node[rows][linked], pivot_node[linked]))
        return rows[alike < absorb]

    if path[0] == state.get("path"):
        same = left[path == path[0]]
        for pivot_node, pivot_content in state["pivots"]:
            same = compare(same, np.full(len(same), pivot_node), pivot_content)
        left = np.concatenate([same, left[path != path[0]]])
    if path[0] != state.get("path") or path[-1] != path[0]:
        state["pivots"] = []
    while len(left):
        first = np.ones(len(left), dtype=bool)
        first[1:] = path[left][1:] != path[left][:-1]
        pivots = left[first]
        if path[pivots[-1]] == path[-1]:
            state["pivots"].append((node[pivots[-1]], content[pivots[-1]]))
        chosen = pivots[np.cumsum(first) - 1][~first]
        left = compare(left[~first], node[chosen], content[chosen])
    state["path"] = path[-1]
    return tuple(np.concatenate(x) for x in zip(*out))


def local_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, label) for nodes of these edges; the label is the smallest node that they connect it to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, one, label[other])
        np.minimum.at(label, other, label[one])
        label = label[label]
        if (label == before).all():
            moved = label < np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]


def merge_labels(labels: DataFrame) -> DataFrame:
    """(node, component) from (a: node, b: smaller node it belongs with), where a node has few labels.

    Nodes with the same labels are merged first, so the graph to be walked holds the
    labels only, not every node once for each.
    """
    own = cut_lineage(labels.where("a != b").groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("labels")))
    used = own.select("labels").distinct().select(F.col("labels")[0].alias("a"), F.explode("labels").alias("b"))
    as_node = own.join(used.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a", F.col("labels")[0].alias("b"))
    merged = connected_components(used.unionByName(as_node))
    known = used.select("b").distinct().join(merged, F.col("b") == F.col("node"), "left").select("b", F.coalesce("component", "b").alias("component"))
    known = cut_lineage(known)
    rest = own.join(known.select(F.col("b").alias("a")), "a", "left_anti").select("a", F.col("labels")[0].alias("b"))
    return known.select(F.col("b").alias("node"), "component").unionByName(rest.join(known, "b").select(F.col("a").alias("node"), "component"))


def candidate_groups(rows: DataFrame, read: Callable[[list[bytes]], np.ndarray], likeness: Likeness, absorb: float, link: float) -> DataFrame:
    """(node, component, blocks, block) of the nodes that are linked, from rows (path, node, content)."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            if batch.num_rows:
                a, b = link_to_pivots(batch.column("path").to_numpy(), batch.column("node").to_numpy(),
                                      read(batch.column("content").to_pylist()), likeness, absorb, link, state)
                a, b = local_labels(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    rows = rows.select("path", "node", "content").repartition("path").sortWithinPartitions("path", "node")
    groups = merge_labels(rows.mapInArrow(edges, "a long, b long"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))


def exact_links(nodes: np.ndarray, copies: np.ndarray, block: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the rows behind the nodes linked to it, and the smallest node of its component in this cell.

    A cell holds one block, or two; with two, only pairs across them count here.
    """
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    links, label = linked @ copies, nodes.copy()
    a, b = np.nonzero(linked)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        if (lower == label).all():
            return links, label
        label = lower


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (node, copies, block, content) of one cell after the other, from rows sorted by cell."""
    key, rows = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("component", "low", "high", "node", "copies", "block", "content")]
        for component, low, high, *row in zip(*columns):
            if (component, low, high) != key:
                if len(rows) > 1:
                    yield rows
                key, rows = (component, low, high), []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def count_links(members: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """(node, links, label) per cell, from members (component, blocks, block, node, copies, content).

    ``linked`` gives the matrix of which contents are similar.
    """
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "content")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in cells_of(batches):
            nodes, where = np.unique(np.array([r[0] for r in rows], np.int64), return_index=True)
            copies, block = (np.array([rows[i][k] for i in where], np.int64) for k in (1, 2))
            links, label = exact_links(nodes, copies, block, linked([rows[i][3] for i in where]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(label)], names=["node", "links", "label"])

    by = ("component", "low", "high")
    return cut_lineage(cells.repartition(*by).sortWithinPartitions(*by).mapInArrow(settle, "node long, links long, label long"))


def classes(rows: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """(id, class_id, n_links) per row (id, node), given nodes (node, copies, id: the smallest) and the links found."""
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = merge_labels(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    known = (nodes.select("node", "copies", "id").join(links, "node", "left").join(linked, "node", "left")
             .select("node", "id", F.coalesce("component", "node").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    smallest = known.groupBy("class").agg(F.min("id").alias("class_id"))
    known = known.join(smallest, "class").select("node", "class_id", "n_links")
    return rows.select("id", "node").join(known, "node", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
