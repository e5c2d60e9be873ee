"""Near-duplicate documents by a chosen-path similarity join over MinHash tokens.

Each document is a set of word shingles with a signature of ``COORDINATES``
minwise tokens. A tree branches documents recursively: a node picks
``BRANCHES`` coordinates at random, the same for all documents that reach it,
and a document moves to one child per picked coordinate, named after its
token there. Similar documents share most tokens, so with two branches the
number of nodes a similar pair shares grows with depth while unrelated
documents part. Nodes of up to ``NODE_SIZE`` documents are compared
exhaustively on their full shingle sets. A pair at the threshold meets in a
tree with a probability of about 0.97; independent trees are added until the
chance of missing it is below ``1 - recall``.

What stays small: documents with equal sets are one document from the start;
nodes with the same members are compared once; a later tree looks only at
nodes whose members aren't yet linked to each other. A node of more than
``NODE_SIZE`` documents is cut into blocks that share one member; members
that this leaves unlinked are then compared with the whole node, block by
block, so no link between different texts is lost to the cut.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import free_name, in_groups
from blotter.llm.texts import WIDTH, distinct, mix, slices, text_shingles
from blotter.operators.graph import connected_components
from blotter.session import checkpoint_dir

COORDINATES, BRANCHES, DEPTH, NODE_SIZE = 64, 2, 2, 2000
BROADCAST_ROWS = 1_000_000
RECALL = 0.9999
_RNG = np.random.default_rng(64)
_FACTOR = _RNG.integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
SKETCH = "id bigint, copy bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The minwise token of every set for every coordinate; sets must not be empty."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * a + b, at[:-1]) for a, b in zip(_FACTOR, _SHIFT)], 1)


def sketch_documents(texts: DataFrame, width: int) -> DataFrame:
    """Per document: size of its shingle set, two fingerprints of the set and its signature (null for an empty set)."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, at = text_shingles(part.column("text"), width)
                sets = [distinct(hashes[a:b]) for a, b in zip(at, at[1:])]
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                tokens: list[bytes | None] = [None] * len(sets)
                if len(full):
                    flat, ends = np.concatenate(sets), np.concatenate(([0], np.cumsum(size[full])))
                    for row, signature in zip(full, signatures(flat, ends)):
                        tokens[row] = signature.tobytes()
                marks = [pa.array(np.array([f(s) for s in sets], np.uint64).view(np.int64))
                         for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s).sum(dtype=np.uint64))]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copy"), pa.array(size), *marks, pa.array(tokens, pa.binary())],
                                                 names=["id", "copy", "n_shingles", "set_a", "set_b", "signature"])

    return texts.mapInArrow(run, SKETCH)


def tree_nodes(tokens: np.ndarray, tree: int) -> np.ndarray:
    """The nodes of one tree that each document reaches at full depth."""
    nodes = np.full((len(tokens), 1), mix(np.array([tree + 1], np.uint64))[0])
    for _ in range(DEPTH):
        children = []
        for branch in range(BRANCHES):
            pick = mix(nodes + np.uint64(branch + 1))
            coordinate = (pick % np.uint64(COORDINATES)).astype(int)
            children.append(mix(pick ^ np.take_along_axis(tokens, coordinate, 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        nodes = np.concatenate(children, 1)
    return nodes


def leaves(sets: DataFrame, trees: range) -> DataFrame:
    """``node, id``: every node that a document reaches in the given trees."""

    def run(batches):
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            for tree in trees:
                nodes = tree_nodes(tokens, tree)
                ids = np.repeat(batch.column("id").to_numpy(), nodes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(nodes.ravel().view(np.int64)), pa.array(ids)], names=["node", "id"])

    return sets.select("id", "signature").mapInArrow(run, "node bigint, id bigint")


def trees_for(threshold: float, recall: float) -> int:
    """Trees needed to meet a pair at the threshold with probability ``recall``."""
    lost = 0.0
    for _ in range(DEPTH):
        lost = (1 - threshold * (1 - lost)) ** BRANCHES
    return max(2, math.ceil(math.log(1 - recall) / math.log(lost)))


def _alike(percent: int, width: int):
    """Links of a group of documents that join parts not linked before; ``component`` holds what earlier trees linked."""

    def links(group: pa.Table) -> pa.RecordBatch | None:
        ids, part = group.column("id").to_numpy(), group.column("component").to_numpy().copy()
        if part.min() == part.max():
            return None
        hashes, at = text_shingles(group.column("text"), width)
        sets = [distinct(hashes[a:b]) for a, b in zip(at, at[1:])]
        size = np.array([len(s) for s in sets])
        # Shingles by small numbers: a table then tells for each shingle of the group whether document i has it.
        known, flat = np.unique(np.concatenate(sets), return_inverse=True)
        flat, at, has = flat.astype(np.int32), np.concatenate(([0], np.cumsum(size))), np.zeros(len(known), np.uint8)
        src, dst = [], []
        for i in range(len(ids) - 1):
            rest = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
            if not len(rest):
                continue
            own, lo = flat[at[i]:at[i + 1]], at[rest[0]]
            has[own] = 1
            both = np.add.reduceat(has[flat[lo:]], at[rest[0]:-1] - lo, dtype=np.int64)[rest - rest[0]]
            has[own] = 0
            for j in rest[100 * both >= percent * (size[i] + size[rest] - both)]:
                if part[j] != part[i]:
                    src.append(ids[i])
                    dst.append(ids[j])
                    part[part == part[j]] = part[i]
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return links


def _block(of: Column, count: Column) -> Column:
    return F.pmod(F.xxhash64(of), F.greatest(F.lit(1), F.ceil(count / NODE_SIZE)))


def _blocks(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0).cast("long"), F.ceil(count / NODE_SIZE).cast("long") - 1))


def _tasks(members: DataFrame) -> DataFrame:
    """``task, id, component``: small nodes whole; large ones in blocks that share the node's first member."""
    block = F.explode(F.when(F.col("id") == F.col("first"), _blocks(F.col("members"))).otherwise(F.array(_block(F.col("id"), F.col("members")))))
    return members.select("node", "id", "component", block.alias("block")).select(F.xxhash64("node", "block").alias("task"), "id", "component")


def _leftover_tasks(members: DataFrame) -> DataFrame:
    """Members of large nodes that aren't linked to the first one, each against every member of the node, in pairs of blocks."""
    large = members.where(F.col("members") > NODE_SIZE)
    large = large.join(large.where("id = first").select("node", F.col("component").alias("main")), "node")
    large = large.join(large.where("component <> main").groupBy("node").agg(F.count(F.lit(1)).alias("left")), "node")
    every = large.select("node", "id", "component", _block(F.col("id"), F.col("members")).alias("b"), F.explode(_blocks(F.col("left"))).alias("a"))
    left = large.where("component <> main").select("node", "id", "component", _block(F.col("id"), F.col("left")).alias("a"),
                                                   F.explode(_blocks(F.col("members"))).alias("b"))
    return every.unionByName(left).select(F.xxhash64("node", "a", "b").alias("task"), "id", "component").distinct()


def _labelled(rows: DataFrame, component: DataFrame | None) -> DataFrame:
    """Rows with the component of their ``id`` so far, at first the id itself."""
    if component is None:
        return rows.withColumn("component", F.col("id"))
    return rows.drop("component").join(component.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _shared_nodes(leaf: DataFrame) -> DataFrame:
    """``node, id`` of nodes whose documents aren't all linked yet, with their size; one node of those with the same members."""
    nodes = leaf.groupBy("node").agg(
        F.count(F.lit(1)).alias("members"), F.min("id").alias("first"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low <> high").groupBy("members", "first", "who").agg(F.min("node").alias("node"))
    return leaf.join(nodes.drop("who"), "node")


def linked_components(sets: DataFrame, texts: DataFrame, percent: int, width: int, recall: float) -> DataFrame:
    """``node, component`` of all linked sets. ``sets``: ``id, signature`` and ``doc``, a document with that set; ``texts``: ``doc, text``."""
    found, component = [], None
    for trees in (range(1), range(1, trees_for(percent / 100, recall))):
        members = _shared_nodes(_labelled(leaves(sets, trees), component)).checkpoint()
        wanted = sets.select("id", "doc").join(members.select("id").distinct(), "id").checkpoint()
        side = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
        own = texts.join(side, "doc").select("id", "text").dropDuplicates(["id"]).checkpoint()
        for tasks in (_tasks, _leftover_tasks):
            groups = tasks(_labelled(members, component)).join(own, "id")
            found.append(in_groups(groups, "task", _alike(percent, width), "src bigint, dst bigint").checkpoint())
            component = connected_components(reduce(DataFrame.unionByName, found))
            if members.where(F.col("members") > NODE_SIZE).isEmpty():
                break
    return component


def _judged(docs: DataFrame, percent: int, width: int, recall: float, doc_id: str, text: str) -> DataFrame:
    """Per row: ``id``, hash of the text ``copy``, ``n_shingles, component_id, kept``."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).withColumn("copy", F.xxhash64("text"))
    sketched = sketch_documents(texts, width).checkpoint()
    equal, doc = ["n_shingles", "set_a", "set_b"], F.struct("id", "copy")
    sets = sketched.where("n_shingles > 0 and id is not null").groupBy(*equal).agg(F.min(doc).alias("doc"), F.first("signature").alias("signature"))
    # An id can hold several texts, so sets get numbers of their own.
    sets = sets.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    component = linked_components(sets, texts.select(doc.alias("doc"), "text"), percent, width, recall)
    linked = sets.select("id", "doc").join(component.withColumnRenamed("node", "id"), "id").checkpoint()
    first = linked.groupBy("component").agg(F.min("doc").alias("first")).checkpoint()
    named = sets.select("id", "doc", *equal).join(linked.join(first, "component").select("id", "first"), "id", "left")
    out = sketched.join(named.select(*equal, F.coalesce("first", "doc").alias("first")), equal, "left")
    return out.select("id", "copy", "n_shingles", F.coalesce("first.id", "id").alias("component_id"), F.coalesce(F.col("first") == doc, F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = WIDTH, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if ``100 * common >= percent * all`` of their
    distinct ``width``-word shingles (A-Z case ignored); fewer words make one
    shingle; texts without words link with nothing. ``component_id`` is the
    smallest id reachable through links, itself included, and ``kept`` marks
    that document. Different texts of one id are documents of their own; rows
    equal in id and text are marked alike. A row with a null id joins the
    component of an equal text; without one its component is null and it is
    kept. Other columns are ignored.
    """
    return _judged(docs, percent, width, recall, doc_id, text).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def _are_in(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents with ``id, copy``; a short list is broadcast, so texts stay where they are."""
    side = F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
    return docs.join(side, docs["doc_id"].cast("long").eqNullSafe(side["id"]) & (F.xxhash64(docs["text"].cast("string")) == side["copy"]), how)


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``, with all its columns.

    Of rows equal in id and text one stays.
    """
    rows = _judged(docs, percent, width, RECALL, "doc_id", "text").groupBy("id", "copy")
    rows = rows.agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept")).where("not kept or n > 1").checkpoint()
    repeated = rows.where("kept").select("id", "copy")
    left = _are_in(docs, rows.select("id", "copy"), "left_anti")
    if repeated.isEmpty():
        return left
    copy = free_name(docs, "copy")
    one = _are_in(docs, repeated, "left_semi").withColumn(copy, F.xxhash64(F.col("text").cast("string"))).dropDuplicates(["doc_id", copy])
    return left.unionByName(one.drop(copy))
