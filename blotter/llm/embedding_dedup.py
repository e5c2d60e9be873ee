"""Exact pairs of near-equal vectors within a label, by dual traversal of cover trees.

Vectors are scaled to length one, so a cosine bound is a distance bound. A
cover tree nests balls whose radii halve from level to level. Two trees are
walked together from their roots: a pair of balls is dropped as soon as their
centres lie further apart than both covering radii and the link distance
allow, and vectors are compared only where balls remain.

Spark spreads the work: equal vectors count as one with a weight, each label
is cut into blocks of about ``BLOCK`` vectors, and every pair of blocks of a
label is one small task with two trees. Near-copies crowd few balls, so a
label full of them costs no more than a label of strangers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import in_groups
from blotter.operators.graph import connected_components
from blotter.session import checkpoint_dir

BLOCK, LEAF, SMALLEST = 4000, 32, 0.25


@dataclass
class Ball:
    """Rows of the vector table within ``radius`` of the first of them; without children they are compared one by one."""

    rows: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray, level: float = 2.0) -> Ball:
    """Nest the rows in balls; ``level`` bounds the radius, and children halve it."""
    away = _distance(x[rows], x[rows[:1]])[:, 0]
    ball = Ball(rows, float(away.max()))
    if len(rows) <= LEAF or level <= SMALLEST:
        return ball
    while len(rows):
        near = _distance(x[rows], x[rows[:1]])[:, 0] <= level / 2
        near[0] = True
        ball.children.append(cover_tree(x, rows[near], level / 2))
        rows = rows[~near]
    return ball


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def close_pairs(x: np.ndarray, a: Ball, y: np.ndarray, b: Ball, reach: float):
    """Pairs of row groups, one of each tree, that may hold vectors within ``reach``; all others are ruled out."""
    if not a.children and not b.children:
        yield a.rows, b.rows
        return
    left, right = a.children or [a], b.children or [b]
    centre = y[[c.rows[0] for c in right]]
    radius = np.array([c.radius for c in right])
    lone = np.array([len(c.rows) == 1 for c in right])
    for lo in range(0, len(left), 500):
        part = left[lo:lo + 500]
        bound = np.array([c.radius for c in part])[:, None] + radius + reach + 1e-9
        keep = _distance(x[[c.rows[0] for c in part]], centre) <= bound
        single = keep & lone & np.array([len(c.rows) == 1 for c in part])[:, None]
        for i in np.flatnonzero(single.any(1)):
            yield part[i].rows, np.concatenate([right[j].rows for j in np.flatnonzero(single[i])])
        for i, j in zip(*np.nonzero(keep & ~single)):
            yield from close_pairs(x, part[i], y, right[j], reach)


def joined_parts(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Connected rows and columns of a link matrix."""
    parts, free = [], linked.any(1)
    while free.any():
        rows = np.zeros(len(linked), bool)
        new, columns = np.zeros(len(linked), bool), np.zeros(linked.shape[1], bool)
        new[free.argmax()] = True
        while new.any():
            rows |= new
            found = linked[new].any(0) & ~columns
            columns |= found
            new = linked[:, found].any(1) & ~rows
        parts.append((np.flatnonzero(rows), np.flatnonzero(columns)))
        free &= ~rows
    return parts


def _links(cosine: float):
    """Links of one pair of blocks: rows ``id, links, other`` count an id's linked vectors or join it to another id."""
    reach = float(np.sqrt(2 - 2 * cosine))

    def links(group: pa.Table) -> pa.RecordBatch:
        side, ids, weight = (group.column(c).to_numpy() for c in ("side", "id", "weight"))
        x = pa.concat_arrays(group.column("vector").chunks).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)  # keeps squares of very large and very small values in range
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        count, src, dst = np.zeros(len(ids), np.int64), [], []
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        own = not len(second)
        if len(first):
            tree = cover_tree(x, first)
            for a, b in close_pairs(x, tree, x, tree if own else cover_tree(x, second), reach):
                linked = x[a] @ x[b].T >= cosine
                if own:
                    linked &= a[:, None] != b
                np.add.at(count, a, linked @ weight[b])
                if not own:
                    np.add.at(count, b, weight[a] @ linked)
                for rows, columns in joined_parts(linked):
                    together = np.concatenate([a[rows], b[columns]])
                    src.append(np.full(len(together) - 1, ids[together[0]]))
                    dst.append(ids[together[1:]])
        counted = np.flatnonzero(count)
        src, dst = np.concatenate([ids[:0], *src]), np.concatenate([ids[:0], *dst])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[counted], src])), pa.array(np.concatenate([count[counted], np.zeros(len(src), np.int64)])),
             pa.array(np.concatenate([np.zeros(len(counted), np.int64), dst]), mask=np.arange(len(counted) + len(dst)) < len(counted))],
            names=["id", "links", "other"])

    return links


def near_equal_vectors(vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``vec_id, n_links, component_id, kept``.

    Vectors of the same label and length are linked if their cosine, in
    double precision, is at least ``cosine``. Null, empty and zero vectors,
    those with null or non-finite components and those without a label link
    with nothing. ``component_id`` is the smallest id reachable through
    links, itself included; ``kept`` marks that vector. Ids should be unique;
    other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    source = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = source.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    same = usable.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("first")).withColumn("length", F.size("vector")).checkpoint()
    blocks = same.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = same.join(F.broadcast(blocks), ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = spread.select(
        F.xxhash64("label", "length", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), F.col("first").alias("id"), "weight", "vector")
    found = in_groups(tasks, "task", _links(cosine), "id bigint, links bigint, other bigint").checkpoint()
    component = connected_components(found.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = same.select("label", "vector", "weight", F.col("first").alias("id")).join(links, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("label", "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    name = F.coalesce("component", "id")
    return source.join(known, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), name.alias("component_id"), name.eqNullSafe(F.col("id")).alias("kept"))
