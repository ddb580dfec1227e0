"""Exact top-k search by inner product with two cover trees.

Vectors near the same pivot are stored in blocks, each with a cover tree: every node covers its points
within a radius, and its children cover them within half of it. Queries have such trees too. Both trees are descended
together, and a pair of nodes is dropped when no inner product between their points can reach the worst
k-th score found so far for the queries below the node.

Blocks meet in two steps. First the roots of all trees are compared, which are small, and each block of queries is searched in
the few blocks of data with the highest bounds. Then it meets only those other blocks whose bound reaches what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled

TOP = 20
SCALE = 64
QUERY_EVERY = 20
# Vectors in a block of data and of queries, and pivots that deal them out at most.
BLOCK, QUERY_BLOCK, PIVOTS = 4096, 1024, 1024
# Blocks of data that each block of queries is searched in before the others are looked at.
FIRST_BLOCKS = 2
# A node is split while its children hold this many points on average; below that a scan is faster.
POINTS_PER_CHILD = 4
# Points of the most promising leaves that are scored before the others are looked at again.
SCORED_FIRST = 256
# Pairs of trees that one task searches at least, and blocks of queries whose matches it holds at once.
PAIRS_PER_TASK, HELD_BLOCKS = 4, 64
NONE = np.iinfo(np.int64).min

TREE = "block long, center array<double>, radius double, size int, vectors binary, ids binary, nodes binary, radii binary"
ROOT = ["block", "center", "radius", "size"]


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, nodes, radii): points in tree order and nodes as (center, start, end, first child, last child + 1).

    A node's points are neighbours in the order, its center is one of them, and its first child has the same center.
    """
    order = np.arange(len(vectors))
    nodes, radii, todo = [[0, 0, len(vectors), 0, 0]], [0.0], [0]
    while todo:
        at = todo.pop()
        _, start, end = nodes[at][:3]
        members = order[start:end]
        away = np.linalg.norm(vectors[members] - vectors[members[0]], axis=1)
        radii[at] = float(away.max())
        left, groups = members, []
        while len(left) and radii[at] and len(groups) * POINTS_PER_CHILD < len(members):
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radii[at] / 2
            groups.append(left[near])
            left = left[~near]
        if len(left) or not groups:
            continue
        order[start:end] = np.concatenate(groups)
        nodes[at][3:] = len(nodes), len(nodes) + len(groups)
        for group in groups:
            todo.append(len(nodes))
            nodes.append([start, start, start + len(group), 0, 0])
            radii.append(0.0)
            start += len(group)
    return order, np.array(nodes, np.int64), np.array(radii)


class Tree:
    """A stored cover tree with its points."""

    def __init__(self, vectors: bytes, ids: bytes, nodes: bytes, radii: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(len(self.ids), -1)
        self.nodes, self.radii = np.frombuffer(nodes, np.int64).reshape(-1, 5), np.frombuffer(radii, np.float64)
        self.centers = self.vectors[self.nodes[:, 0]]
        self.norms = np.linalg.norm(self.centers, axis=1)

    def children(self, node: int) -> range:
        return range(self.nodes[node, 3], self.nodes[node, 4])


class Best:
    """The ``top`` best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, top: int):
        self.queries, self.top = queries, top
        self.scores = np.full((len(queries), top), NONE)
        self.ids = np.full((len(queries), top), np.iinfo(np.int64).max)

    def add(self, start: int, end: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of queries ``start`` to ``end`` with ``ids``; a query is never its own result."""
        scores = np.where(self.queries[start:end, None] == ids, NONE, scores)
        least = self.scores[start:end, -1]
        if scores.shape[1] > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, axis=1)[:, -self.top])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        held = np.repeat(np.arange(end - start), self.top)
        rows = np.concatenate([held, row])
        all_scores = np.concatenate([self.scores[start:end].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[start:end].ravel(), ids[column]])
        order = np.lexsort((all_ids, -np.maximum(all_scores, NONE + 1), rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order = order[place < self.top]
        self.scores[start:end] = all_scores[order].reshape(-1, self.top)
        self.ids[start:end] = all_ids[order].reshape(-1, self.top)


def dual_search(queries: Tree, data: Tree, best: Best, floor: float = -np.inf) -> int:
    """Bring ``best`` up to date with all of ``data``; returns the number of scores computed.

    Scores below ``floor`` may be left out.
    """
    width, computed = max(queries.vectors.shape[1], data.vectors.shape[1]), 0
    ours, theirs = (np.pad(tree.vectors, ((0, 0), (0, width - tree.vectors.shape[1]))) for tree in (queries, data))
    inner = data.nodes[:, 3] < data.nodes[:, 4]
    todo = [(0, np.array([0]))]
    while todo:
        node, others = todo.pop()
        center, start, end = queries.nodes[node, :3]
        radius = queries.radii[node]
        highest = (theirs[data.nodes[others, 0]] @ ours[center] + radius * data.norms[others]
                   + data.radii[others] * (queries.norms[node] + radius))
        others = others[np.argsort(-highest)][:np.count_nonzero(highest + 1e-9 * np.abs(highest) + 1e-6
                                                                >= max(floor, best.scores[start:end, -1].min()))]
        if not len(others):
            continue
        split = others[inner[others]]
        if queries.children(node) and (not len(split) or radius >= data.radii[split].max()):
            todo += [(child, others) for child in queries.children(node)]
        elif len(split):
            parts = np.concatenate([np.arange(*data.nodes[other, 3:]) for other in split])
            todo.append((node, np.concatenate([others[~inner[others]], parts])))
        else:
            # The most promising leaves come first, so that what they give can rule out the rest.
            sizes = np.cumsum(data.nodes[others, 2] - data.nodes[others, 1])
            few = int(np.searchsorted(sizes, SCORED_FIRST)) + 1
            if few < len(others):
                todo.append((node, others[few:]))
            points = np.concatenate([np.arange(*data.nodes[other, 1:3]) for other in others[:few]])
            scores = np.rint(ours[start:end] @ theirs[points].T).astype(np.int64)
            computed += scores.size
            best.add(start, end, scores, data.ids[points])
    return computed


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors that are null or hold null, NaN or infinity are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"))


def tree_blocks(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """Cover trees of blocks of about ``size`` vectors that share their nearest pivot."""

    @F.pandas_udf("int")
    def nearest(column: pd.Series) -> pd.Series:
        padded = np.zeros((len(column), max([pivots.shape[1], *map(len, column)])))
        for i, vector in enumerate(column):
            padded[i, :len(vector)] = vector
        known = np.pad(pivots, ((0, 0), (0, padded.shape[1] - pivots.shape[1])))
        return pd.Series((np.square(known).sum(axis=1) - 2 * padded @ known.T).argmin(axis=1))

    def build(table: pa.Table) -> pa.Table:
        lists = table.column("vector").to_pylist()
        points = np.zeros((len(lists), max(1, *map(len, lists)) if len(lists) > 1 else max(1, len(lists[0]))))
        for i, vector in enumerate(lists):
            points[i, :len(vector)] = vector
        # Repeated rows share a pivot and a part, so they meet here.
        ids = table.column("vec_id").to_numpy()
        once = list({(vec_id, point.tobytes()): i for i, (vec_id, point) in enumerate(zip(ids, points))}.values())
        points, ids = points[once], ids[once]
        order, nodes, radii = cover_tree(points)
        ids = ids[order]
        block = (table.column("pivot")[0].as_py() << 32) + table.column("part")[0].as_py()
        root = {"block": [block], "center": [points[order[0]].tolist()], "radius": [radii[0]], "size": pa.array([len(ids)], pa.int32())}
        return pa.table(root | {name: [part.tobytes()] for name, part in
                                (("vectors", points[order]), ("ids", ids), ("nodes", nodes), ("radii", radii))})

    near = vectors.withColumn("pivot", nearest("vector"))
    parts = near.groupBy("pivot").agg(F.ceil(F.count("*") / size).alias("parts"))
    return (near.join(F.broadcast(parts), "pivot").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)"))
            .groupBy("pivot", "part").applyInArrow(build, TREE))


def root_pairs(queries: DataFrame, data: DataFrame) -> DataFrame:
    """(q_block, q_size, block, highest): the highest inner product that each pair of trees can hold, from their roots alone."""

    def product(one: str, other: str) -> Column:
        return F.aggregate(F.zip_with(one, other, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)

    roots = data.select(*ROOT, F.sqrt(product("center", "center")).alias("norm"))
    ours = queries.select(*ROOT, F.sqrt(product("center", "center")).alias("norm")).toDF(*(f"q_{name}" for name in (*ROOT, "norm")))
    highest = product("q_center", "center") + F.col("q_radius") * F.col("norm") + F.col("radius") * (F.col("q_norm") + F.col("q_radius"))
    return ours.crossJoin(roots).select("q_block", "q_size", "block", highest.alias("highest"))


def best_first(pairs: DataFrame) -> DataFrame:
    """``pairs`` with their ``place`` among those of the same queries, the highest bounds first."""
    return pairs.withColumn("place", F.row_number().over(W.partitionBy("q_block").orderBy(F.desc("highest"), "block")))


def open_pairs(pairs: DataFrame, found: DataFrame, top: int) -> DataFrame:
    """The later ``pairs`` that can still change a result, with the least ``top``-th score ``found`` for their queries as ``floor``."""
    place = F.row_number().over(W.partitionBy("q_block", "query_id").orderBy(F.desc("score")))
    floors = (found.withColumn("held", place).where(F.col("held") == top)
              .groupBy("q_block").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("full")))
    # A query with fewer matches so far can take any.
    floor = F.when(F.col("full") == F.col("q_size"), F.col("least")).otherwise(float("-inf"))
    reach = F.col("highest") + 1e-9 * F.abs("highest") + 1e-6
    return (pairs.where(F.col("place") > FIRST_BLOCKS).join(floors, "q_block", "left").withColumn("floor", floor)
            .where(reach >= F.col("floor")).select("q_block", "block", "floor"))


def searched(pairs: DataFrame, queries: DataFrame, data: DataFrame, top: int) -> DataFrame:
    """(q_block, query_id, vec_id, score): the best matches within the given ``pairs`` (``q_block``, ``block``, ``floor``) of trees."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, floor, *parts = (column[row].as_py() for column in batch.columns)
                tree = Tree(*parts[:4])
                seen = known.setdefault(block, Best(tree.ids, top))
                dual_search(tree, Tree(*parts[4:]), seen, floor)
                if len(known) > HELD_BLOCKS:
                    yield results(known)
                    known = {}
        if known:
            yield results(known)

    def results(known: dict[int, Best]) -> pa.RecordBatch:
        block = np.concatenate([np.full(best.scores.size, block) for block, best in known.items()])
        query = np.concatenate([np.repeat(best.queries, top) for best in known.values()])
        scores, ids = (np.concatenate([getattr(best, name).ravel() for best in known.values()]) for name in ("scores", "ids"))
        real = scores > NONE
        return pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (block, query, ids, scores)],
                                          ["q_block", "query_id", "vec_id", "score"])

    parts = ["vectors", "ids", "nodes", "radii"]
    ours = queries.select(F.col("block").alias("q_block"), *(F.col(name).alias(f"q_{name}") for name in parts))
    met = pairs.join(ours, "q_block").join(data.select("block", *parts), "block")
    return (met.select("q_block", "floor", *(f"q_{name}" for name in parts), *parts)
            .coalesce(max(1, -(-pairs.count() // PAIRS_PER_TASK)))
            .mapInArrow(search, "q_block long, query_id long, vec_id long, score long"))


def top_matches(data: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` highest inner products over ``data``.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers as doubles). A query's own id is never among its results,
    ties go to the smaller id, and a query gets fewer rows if there are fewer vectors. Missing
    trailing components count as zero. Repeated rows count once. Empty tables give no rows.
    """
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(sample)), max([1, *(len(row.vector) for row in sample)])))
    for i, row in enumerate(sample):
        pivots[i, :len(row.vector)] = row.vector
    # No more pivots than blocks are needed, or blocks would be small.
    pivots = pivots[:max(1, data.count() // BLOCK)]
    ours, theirs = settled(tree_blocks(queries, pivots, QUERY_BLOCK)), settled(tree_blocks(data, pivots, BLOCK))
    pairs = settled(best_first(root_pairs(ours, theirs)))
    first = pairs.where(F.col("place") <= FIRST_BLOCKS).select("q_block", "block", F.lit(float("-inf")).alias("floor"))
    early = settled(searched(first, ours, theirs, top))
    found = early.union(searched(settled(open_pairs(pairs, early, top)), ours, theirs, top))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = settled(whole_vectors(read_corpus(spark, data_dir, "embeddings")))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
