"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the hash of each of its prefixes. Any two spans, of one text or two, are compared from four
entries, so the longest stretch that two texts share from a place on is found by binary search. The
last entry is the digest that equal texts share; the likeness of two fingerprints is the part of the longer text that
stretches common to both texts, in the same order, cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus

# Two prime moduli 2^31 - 1 and 2^31 - 19 with a base for each; sums of 2^33 terms below 2^31 fit 64 bits.
MODULI = ((1 << 31) - 1, (1 << 31) - 19)
BASES = (1_000_003, 786_433)
# Code points of the spans looked up to find where two texts agree again; no common stretch of twice as many is missed.
SPAN = 16
# Places of the table that sorts out most spans without a partner; a power of two.
SIEVE = 1 << 18
# Stands for a missing doc_id.
LOWEST = -(1 << 63)
# Behind every place of every text.
NEVER = np.iinfo(np.int64).max
# Stretches of the doc_id order per shuffle partition, which evens out the partitions.
STRETCHES = 4


class Powers:
    """Powers of both bases, extended as longer texts come."""

    def __init__(self):
        self.rows = np.ones((2, 1), np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while self.rows.shape[1] < count:
            step = np.array([[pow(base, self.rows.shape[1], m)] for base, m in zip(BASES, MODULI)], np.uint64)
            more = self.rows * step % np.array(MODULI, np.uint64)[:, None]
            self.rows = np.hstack([self.rows, more])
        return self.rows


def longest(agrees: Callable[[int], bool], at_most: int) -> int:
    """The greatest length up to ``at_most`` that agrees, given that all shorter ones do too."""
    low, high = 0, at_most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agrees(middle) else (low, middle - 1)
    return low


class PrefixHashes:
    """The prefix array of one text: entry i hashes its first i code points."""

    def __init__(self, text: str, powers: Powers):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.powers = len(codes), powers
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        weights = powers.upto(self.size + 1)
        for row, modulus in enumerate(MODULI):
            terms = codes * weights[row, :self.size] % np.uint64(modulus)
            self.sums[row, 1:] = np.cumsum(terms) % np.uint64(modulus)

    def digest(self) -> str:
        return f"{self.size:08x}{int(self.sums[0, -1]):08x}{int(self.sums[1, -1]):08x}"

    def same_span(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` code points from ``start`` on equal those of ``other`` from ``other_start`` on."""
        weights = self.powers.upto(max(self.size, other.size) + 1)
        for row, modulus in enumerate(MODULI):
            mine = int(self.sums[row, start + length]) - int(self.sums[row, start])
            theirs = int(other.sums[row, other_start + length]) - int(other.sums[row, other_start])
            # The span that starts earlier carries smaller powers and is lifted to the other's.
            mine *= int(weights[row, max(0, other_start - start)])
            theirs *= int(weights[row, max(0, start - other_start)])
            if (mine - theirs) % modulus:
                return False
        return True

    def common_start(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """Length of the longest stretch that both texts share from the given places on."""
        return longest(lambda length: self.same_span(start, other, other_start, length),
                       min(self.size - start, other.size - other_start))

    def common_end(self, other: PrefixHashes, at_most: int, end: int | None = None, other_end: int | None = None) -> int:
        """Length of the longest stretch of up to ``at_most`` code points that both share before the given places."""
        end, other_end = self.size if end is None else end, other.size if other_end is None else other_end
        return longest(lambda length: self.same_span(end - length, other, other_end - length, length), at_most)

    def span_keys(self, starts: np.ndarray, row: int, reach: int) -> np.ndarray:
        """Hashes under one modulus of the spans from ``starts`` on, lifted to the power ``reach`` to be comparable."""
        modulus, sums = np.uint64(MODULI[row]), self.sums[row]
        spans = (sums[starts + SPAN] + modulus - sums[starts]) % modulus
        return spans * self.powers.upto(reach + 1)[row, reach - starts] % modulus

    def common_spans(self, other: PrefixHashes, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of this text that are blocks of the other, leaving out ``start`` and ``end`` code points of both.

        Returns their places, their numbers among the distinct blocks, and all blocks as number * other.size + place,
        closed by ``NEVER``.
        """
        mine = np.arange(start, self.size - end - SPAN + 1)
        blocks = np.arange(start, other.size - end - SPAN + 1, SPAN)
        reach, mask = max(self.size, other.size), np.uint64(SIEVE - 1)
        wanted, keys = other.span_keys(blocks, 0, reach), self.span_keys(mine, 0, reach)
        sieve = np.zeros(SIEVE, bool)
        sieve[wanted & mask] = True
        held = np.flatnonzero(sieve[keys & mask])
        mine, shift = mine[held], np.uint64(31)
        keys = keys[held] << shift | self.span_keys(mine, 1, reach)
        distinct, numbers = np.unique(wanted << shift | other.span_keys(blocks, 1, reach), return_inverse=True)
        number = np.searchsorted(distinct, keys)
        held = np.flatnonzero(np.append(distinct, np.uint64(1 << 63))[number] == keys)
        return mine[held], number[held], np.append(np.sort(numbers * other.size + blocks), NEVER)

    def common_between(self, other: PrefixHashes, start: int, end: int) -> int:
        """Code points in stretches that both share in the same order between ``start`` and ``end`` ones at their ends.

        Where the texts part, they go on at the common span for which the fewest code points are skipped.
        """
        if min(self.size, other.size) - start - end < SPAN:
            return 0
        places, numbers, blocks = self.common_spans(other, start, end)
        total, mine, theirs = 0, start, start
        while True:
            first, count, best = int(np.searchsorted(places, mine)), 16, None
            while first < len(places) and (best is None or places[first] - mine < best[0]):
                some, lowest = places[first:first + count], numbers[first:first + count] * other.size
                found = np.searchsorted(blocks, lowest + theirs)
                partner = blocks[found] - lowest
                skipped = np.where(partner < other.size, some - mine + partner - theirs, NEVER)
                least = int(skipped.argmin())
                if partner[least] < other.size and (best is None or skipped[least] < best[0]):
                    best = int(skipped[least]), int(some[least]), int(partner[least])
                first, count = first + count, 2 * count
            if best is None:
                return total
            _, at, other_at = best
            before = self.common_end(other, min(at - mine, other_at - theirs), at, other_at)
            length = min(self.common_start(other, at, other_at), self.size - end - at, other.size - end - other_at)
            total, mine, theirs = total + before + length, at + length, other_at + length

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text covered by stretches common to both in the same order; 1 exactly for equal texts."""
        if not max(self.size, other.size):
            return 1.0
        start = self.common_start(other)
        end = self.common_end(other, min(self.size, other.size) - start)
        return (start + self.common_between(other, start, end) + end) / max(self.size, other.size)


def with_tail_of_next(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many code points from the start of ``following``, or all it has."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def stretch_tops(docs: DataFrame, count: int) -> list[int]:
    """The greatest doc_id of each of about ``count`` stretches of similar size, rising; a missing id counts as ``LOWEST``.

    Quantiles are doubles, which miss ids beyond 2^53, so they only deal out the ids whose maxima are taken.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    shares = [i / count for i in range(1, count + 1)]
    rough = sorted({min(int(x), (1 << 63) - 1) for x in ids.approxQuantile("doc_id", shares, 0.2 / count)})

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, tops = np.array(rough, np.int64), np.full(len(rough) + 1, LOWEST)
        held = np.zeros(len(tops), bool)
        for batch in batches:
            key = batch.column(0).fill_null(LOWEST).to_numpy(zero_copy_only=False)
            stretch = np.searchsorted(bounds, key)
            np.maximum.at(tops, stretch, key)
            held[stretch] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(tops[held])], ["stretch", "top"])

    tops = ids.mapInArrow(highest, "stretch long, top long").groupBy("stretch").agg(F.max("top").alias("top"))
    return sorted(row.top for row in tops.collect())


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """(stretch, follows, doc_id, packed text), laid out so that each row's next document is the row behind it.

    Documents go down by doc_id, and the first comes after the last. The order is cut into stretches at existing
    ids, so the document behind a stretch is known: it is sent there too, marked ``follows``. Texts travel
    compressed. Rows without a doc_id come last; among equal ids the order is that of their texts.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = stretch_tops(docs, parts * STRETCHES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, bounds = zstandard.ZstdCompressor(level=1), np.array(tops, np.int64)
        for batch in batches:
            key = batch.column(0).fill_null(LOWEST).to_numpy(zero_copy_only=False)
            packed = pa.array([packer.compress(text.as_py() or b"") for text in batch.column(1)], pa.binary())
            stretch = np.searchsorted(bounds, key)
            behind = np.flatnonzero(bounds[stretch] == key)
            rows = np.concatenate([np.arange(len(key)), behind])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([stretch, (stretch[behind] + 1) % len(bounds)])),
                 pa.array(np.arange(len(rows)) >= len(key)), pa.array(key[rows]), batch.column(0).take(pa.array(rows)),
                 packed.take(pa.array(rows))], ["stretch", "follows", "key", "doc_id", "packed"])

    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        deal, "stretch long, follows boolean, key long, doc_id long, packed binary")
    return dealt.repartition(parts, "stretch").sortWithinPartitions("stretch", "follows", F.desc("key"), "packed")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each row's fingerprint, and how like it are its edited text and the next document.

    ``docs`` needs ``doc_id`` and ``text``. A null text counts as empty. Texts too short to edit equal their
    edited text. The only row of a table is its own next document; an empty table gives no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, powers = zstandard.ZstdDecompressor(), Powers()
        before = None
        for batch in batches:
            found = []
            for stretch, follows, doc_id, packed in zip(*(column.to_pylist() for column in batch.columns)):
                text = unpacker.decompress(packed).decode("utf-8", "replace")
                hashes = PrefixHashes(text, powers)
                if before and before[0] == stretch:
                    _, last_id, last_text, last = before
                    edited_text = with_tail_of_next(last_text, text)
                    edited = PrefixHashes(edited_text, powers)
                    found.append((last_id, last.size, hashlib.sha256(edited_text.encode("utf-8")).hexdigest(),
                                  last.digest(), edited.digest(), last.likeness(edited), last.likeness(hashes)))
                # Only the first row sent along closes its stretch.
                before = None if follows else (stretch, doc_id, text, hashes)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) if i else pa.array(column, pa.int64())
                                                  for i, column in enumerate(zip(*found))], FINGERPRINT_COLUMNS)

    return in_order_with_next(docs).select("stretch", "follows", "doc_id", "packed").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


FINGERPRINT_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                       "near_next"]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' fingerprints beside those of their edited texts."""
    return fingerprint_documents(read_corpus(spark, data_dir, "documents"))
