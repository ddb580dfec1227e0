"""Dealing documents into shards of near-equal size while equal texts stay together.

Texts are hashed into a fixed number of ordered units, so equal texts share a unit, and the
units' sizes are all the driver sees. The smallest feasible shard capacity over the ordered units is
found by binary search, with a greedy check of each capacity, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled

SHARDS = 24
# Ordered atomic units; also the bound on rows that reach the driver or are broadcast.
UNIT_BITS = 16
# Rows are numbered in cells of about this share of all rows.
CELLS = 1 << 14
ROW_OVERHEAD = 8


def shards_needed(ends: list[int], capacity: int, first: int = 0) -> int:
    """Shards that greedy filling takes from unit ``first`` on; each unit must fit the capacity."""
    needed = 0
    while first < len(ends):
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity)
        needed += 1
    return needed


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all sizes."""
    ends = list(accumulate(sizes))
    low = max(max(sizes, default=0), -(-(ends[-1] if ends else 0) // shards))
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shards_needed(ends, middle) <= shards else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First unit of each shard after the first, none above the smallest feasible capacity.

    Each cut falls as near to an even share of the rest as the capacity and the shards left allow.
    """
    ends, capacity = list(accumulate(sizes)), smallest_capacity(sizes, shards)
    cuts, first = [], 0
    for left in range(shards - 1, 0, -1):
        done = ends[first - 1] if first else 0
        total = ends[-1] if ends else 0
        share = done + (total - done) / (left + 1)
        last = bisect_right(ends, done + capacity)
        cut = min(bisect_right(ends, share), last)
        if cut < last and ends[cut] - share < share - (ends[cut - 1] if cut else 0):
            cut += 1
        if shards_needed(ends, capacity, cut) > left:
            cut = last
        cuts.append(cut)
        first = cut
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as an empty one. Repeated rows each take a slot of their own, in
    any order. With fewer units than shards some shards stay empty; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settled(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS).alias("unit")))
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    held = sorted(units.collect())
    cuts = [held[cut].unit if cut < len(held) else 1 << UNIT_BITS
            for cut in contiguous_cuts([unit.size for unit in held], shards)]
    shard = sum(((F.col("unit") >= cut).cast("int") for cut in cuts), F.lit(0))
    per_cell = max(1, sum(unit.rows for unit in held) // CELLS)

    parts = units.select("unit", F.ceil(F.col("rows") / per_cell).alias("parts"))
    rows = rows.join(F.broadcast(parts), "unit").withColumn("part", F.expr("pmod(xxhash64(doc_id, size), parts)"))
    cells = rows.groupBy("unit", "part").agg(F.count("*").alias("rows")).withColumn("shard", shard)
    before = W.partitionBy("shard").orderBy("unit", "part").rowsBetween(W.unboundedPreceding, -1)
    firsts = cells.select("unit", "part", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(W.partitionBy("unit", "part").orderBy("doc_id"))
    return (rows.withColumn("number", number).join(F.broadcast(firsts), ["unit", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; adding a shard moves rows, so no grown shard is given."""
    return shard_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
