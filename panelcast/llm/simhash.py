"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments of at most 23 bits. Two fingerprints at most
two bits apart agree fully in one segment and differ by at most one bit in the next (counted
in a circle). The second segment is decoded with the perfect Golay code: its home key is the codeword within
three bits, its other keys the codewords four bits away. A neighbour's home key is always among
them, so joining home keys with all keys finds every such pair, and the bit distance is then verified.

Keys that very many fingerprints share are not joined. Their fingerprints are spread to all values one bit
away instead: two fingerprints are at most two bits apart exactly if they share such a value, and at most 65
share any one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled
from panelcast.llm.components import component_ids

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints under one home key up to which they are compared in pairs.
COMPARED_AT_ONCE = 64
# (shift, bits) of the three segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Shingles whose bits are counted together, which bounds memory for long texts.
COUNTED_AT_ONCE = 1 << 16

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS, GOLAY_CHECKS = 23, 11


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 text: bit i is set if it is set in over half the hashes of its word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. Fewer words than a shingle
    holds count as one shingle; no words give zero.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts[:max(1, len(found) - words + 1)].tolist(), ends[min(words, len(found)) - 1:].tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), COUNTED_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans[at:at + COUNTED_AT_ONCE]], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each row's fingerprint as a signed 64-bit integer; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(text.as_py() or b"", words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        hashed, "doc_id long, bits long")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error of up to three bits, and the five errors of four bits if that one has three."""
    powers = [1]
    for _ in range(GOLAY_BITS - 1):
        step = powers[-1] << 1
        powers.append(step ^ GOLAY_GENERATOR if step >> GOLAY_CHECKS else step)
    near, far = np.zeros(1 << GOLAY_CHECKS, np.int64), [[] for _ in range(1 << GOLAY_CHECKS)]
    for weight in range(1, 5):
        for chosen in combinations(range(GOLAY_BITS), weight):
            error, syndrome = sum(1 << i for i in chosen), 0
            for i in chosen:
                syndrome ^= powers[i]
            if weight < 4:
                near[syndrome] = error
            else:
                far[syndrome].append(error)
    return near, np.array([(errors + [0] * 5)[:5] if bin(near[s]).count("1") == 3 else [0] * 5
                           for s, errors in enumerate(far)], np.int64)


def codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword within three bits of each segment, and the five at four bits (or that one again)."""
    rest = segments.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - GOLAY_CHECKS), 0)
    near, far = golay_tables()
    home = segments ^ near[rest]
    others = far[rest]
    return home, np.where(others > 0, segments[:, None] ^ others, home[:, None])


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, home): the keys of each fingerprint; the first eleven bits of a codeword only check it."""
    parts = [(bits.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << size) - 1)
             for shift, size in SEGMENTS]
    rows, keys, homes = [], [], []
    for i in range(3):
        home, others = codewords(parts[(i + 1) % 3])
        exact = (parts[i] << 2 | i) << (GOLAY_BITS - GOLAY_CHECKS)
        row = np.arange(len(bits))
        many, other = np.nonzero(others != home[:, None])
        rows += [row, many]
        keys += [exact | home >> GOLAY_CHECKS, exact[many] | others[many, other] >> GOLAY_CHECKS]
        homes += [np.ones(len(row), bool), np.zeros(len(many), bool)]
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def keyed(classes: DataFrame) -> DataFrame:
    """(key, home, bits, doc) for each key of each distinct fingerprint of ``classes`` (bits, doc)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            row, key, home = golay_keys(bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, home, bits[row], doc[row])],
                                             ["key", "home", "bits", "doc"])

    return classes.select("bits", "doc").mapInArrow(spread, "key long, home boolean, bits long, doc long")


def near_links(classes: DataFrame) -> DataFrame:
    """(a, b): links that connect exactly the documents whose distinct fingerprints differ in at most two bits."""
    keys = keyed(classes)
    homes = keys.where("home")
    crowded = settled(homes.groupBy("key").count().where(F.col("count") > COMPARED_AT_ONCE).select("key"))
    one, other = (homes.join(crowded, "key", "left_anti").select("key", F.col("bits").alias("x"), F.col("doc").alias("a")),
                  keys.select("key", F.col("bits").alias("y"), F.col("doc").alias("b")))
    pairs = (one.join(other, "key").where((F.col("a") != F.col("b"))
                                          & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= MAX_BITS))
             .select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    beside = (keys.join(crowded, "key", "left_semi").select("bits", "doc").distinct()
              .select("doc", F.explode(flips).alias("flip"), "bits")
              .select("doc", F.col("bits").bitwiseXOR(F.col("flip")).alias("value")))
    shared = beside.groupBy("value").agg(F.collect_set("doc").alias("docs")).where(F.size("docs") > 1)
    return pairs.union(shared.select(F.array_min("docs").alias("a"), F.explode("docs").alias("b")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id) for each row of ``docs`` (``doc_id``, ``text``).

    The component is the least doc_id reachable over fingerprints at most two bits apart; equal
    fingerprints, those of empty and null texts included, are always linked. Repeated rows
    stay repeated, rows without a doc_id share what their text's fingerprint gives, and an empty table gives no rows.
    """
    marked = settled(fingerprints(docs, words))
    classes = settled(marked.groupBy("bits").agg(F.min("doc_id").alias("doc")))
    linked = component_ids(near_links(classes.where("doc IS NOT NULL")))
    found = settled(classes.join(linked, classes["doc"] == linked["node"], "left")
                    .select("bits", F.coalesce("component", "doc").alias("component_id")))
    return marked.join(found, "bits").select("doc_id", "bits", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the least doc_id.

    A row that repeats another's doc_id and text goes too. A row without a doc_id stays unless it repeats one, since
    no group can name it. Columns stay as they are.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
