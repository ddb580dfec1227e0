"""Compressing vectors to short codes with codebooks for each part of a vector.

Each partition keeps its vectors in blocks, with a cover tree over every part: a node covers its points within a radius, and cumulative
sums in tree order give the sum of any node's points. In each round of Lloyd's method, a node whose center is nearer to one entry
than to all others by more than twice its radius goes to that entry as a whole. Only the other nodes are
opened, down to single points, which are compared exactly. What a round brings to the driver is one sum for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled
from panelcast.llm.nearest import cover_tree
from panelcast.operators.joins import broadcast_if_small

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
# Vectors in a block; a partition's last block may be smaller.
BLOCK = 8192
# Scaled components are held within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x); vectors that are null or hold null, NaN or infinity are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def whole(x):
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))

    return embeddings.where(usable).select(F.col("vec_id").cast("long"), "label", F.transform("embedding", whole).alias("vector"))


def padded(vectors: list[list[int]], width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; missing trailing ones are zero."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry."""
    return np.square(points[:, None] - entries[None]).sum(axis=2)


class PartTree:
    """A cover tree over one part of a block's vectors."""

    def __init__(self, order: bytes, sums: bytes, nodes: bytes, radii: bytes):
        self.order = np.frombuffer(order, np.int64)
        self.sums = np.frombuffer(sums, np.int64).reshape(len(self.order) + 1, -1)
        self.nodes, self.radii = np.frombuffer(nodes, np.int64).reshape(-1, 5), np.frombuffer(radii, np.float64)

    @staticmethod
    def build(points: np.ndarray) -> list[bytes]:
        order, nodes, radii = cover_tree(points.astype(np.float64))
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
        return [part.tobytes() for part in (order, sums, nodes, radii)]

    def points(self, places: np.ndarray) -> np.ndarray:
        return self.sums[places + 1] - self.sums[places]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, entry) of stretches in tree order that belong to an entry; ties go to the lower one."""
        found, level = [], np.array([0])
        while len(level):
            center, start, end, first, last = self.nodes[level].T
            away = squares(self.points(center), entries)
            nearest = away.argmin(axis=1)
            if len(entries) > 1:
                two = np.sqrt(np.partition(away, 1, axis=1)[:, :2])
                sure = (two[:, 1] - two[:, 0] > 2 * self.radii[level] * (1 + 1e-9) + 1e-6) | (self.radii[level] == 0)
            else:
                sure = np.ones(len(level), bool)
            found.append((start[sure], end[sure], nearest[sure]))
            leaf = ~sure & (first == last)
            single = ranges(start[leaf], end[leaf])
            if len(single):
                found.append((single, single + 1, squares(self.points(single), entries).argmin(axis=1)))
            inner = ~sure & (first < last)
            level = ranges(first[inner], last[inner])
        return tuple(map(np.concatenate, zip(*found)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, in a row."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def tree_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """One row per block with its ids, labels and the trees of all parts; no vector leaves its partition."""
    label = vectors.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            while size >= BLOCK:
                rows = pa.Table.from_batches(held)
                yield block(rows.slice(0, BLOCK))
                held, size = rows.slice(BLOCK).to_batches(), size - BLOCK
        if size:
            yield block(pa.Table.from_batches(held))

    def block(rows: pa.Table) -> pa.RecordBatch:
        points = padded(rows["vector"].to_pylist(), width)
        trees = [tree for part in np.split(points, parts, axis=1) for tree in PartTree.build(part)]
        ids, labels = (rows[name].combine_chunks() for name in ("vec_id", "label"))
        ends = pa.array([0, len(rows)], pa.int32())
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, labels),
                                           pa.array([trees], pa.list_(pa.binary()))], ["ids", "labels", "trees"])

    return vectors.mapInArrow(build, f"ids array<long>, labels array<{label}>, trees array<binary>")


def part_trees(packed: list[bytes]) -> list[PartTree]:
    return [PartTree(*packed[i:i + 4]) for i in range(0, len(packed), 4)]


def entry_sums(blocks: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum and number of the points nearest to each entry."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for packed in batch.column(0):
                for total, tree, codebook in zip(totals, part_trees(packed.as_py()), codebooks):
                    start, end, entry = tree.assign(codebook)
                    np.add.at(total, entry, np.column_stack([tree.sums[end] - tree.sums[start], end - start]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    sums = np.zeros(codebooks.size + parts * entries, np.int64)
    for row in blocks.select("trees").mapInArrow(add, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    return sums[..., :-1], sums[..., -1:]


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the nearest entry of each part in two hexadecimal digits, and the squared distances added up."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, packed = (batch.column(name)[row] for name in ("ids", "labels", "trees"))
                codes, errors = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, (tree, codebook) in enumerate(zip(part_trees(packed.as_py()), codebooks)):
                    start, end, entry = tree.assign(codebook)
                    places, entry = ranges(start, end), np.repeat(entry, end - start)
                    codes[tree.order[places], part] = entry
                    errors[tree.order[places]] += np.square(tree.points(places) - codebook[entry]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([code.tobytes().hex() for code in codes]),
                                                  pa.array(errors)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(assign, f"vec_id long, label {label}, code string, error long")


def compress_vectors(embeddings: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error), codebooks) for ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    The codebooks (part, entry, component) start as the vectors with the smallest ids; fewer vectors give fewer entries. An
    entry that no vector is nearest to stays as it is. Shorter vectors count as padded with zeros. Equal vectors
    have equal codes, ties go to the lower entry, and an empty table gives no rows. At most 256 entries.
    """
    vectors = scaled_vectors(embeddings, scale)
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = parts * -(-longest // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    codebooks = padded([row["vector"] for row in first], width).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    blocks = settled(tree_blocks(vectors, width, parts))
    for _ in range(rounds if len(first) else 0):
        sums, counts = entry_sums(blocks, codebooks)
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return encode(blocks, codebooks), codebooks


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    codes = settled(codes)
    sums, _ = broadcast_if_small(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    same = F.col("c.label").eqNullSafe(F.col("s.label"))
    return codes.alias("c").join(sums.alias("s"), same).select("vec_id", "code", "error", "label_error",
                                                              F.lit(digest).alias("codebooks_sha256"))
