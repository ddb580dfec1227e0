"""Packing tokenised documents into fixed training windows with little padding.

Documents are tokenised and packed where they are read: a task gathers documents up
to a token bound, packs them by best-fit decreasing, writes them out and goes on. Nothing
is shuffled, and no task holds more than one such batch beside one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus
from panelcast.llm.tokens import tokenizer_file, word_encoder

WINDOW = 4096
END_OF_DOCUMENT = 2
# Tokens that a task packs together; more means less padding and more memory.
BATCH_TOKENS = 1 << 23
# Sequence ids are the task's number followed by this many bits of the window's number within the task.
SEQUENCE_BITS = 36

PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "token_bytes binary")
ARROW_PIECES = pa.schema([(name, pa.binary() if name == "token_bytes" else pa.int64())
                          for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                                       "token_bytes")])


class OpenWindows:
    """Open windows by room left: a segment tree over 0..capacity counts the windows below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``need``."""
        node = self.leaves + need
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int = WINDOW) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (item, start, length, window, offset) and the number of windows used.

    An item longer than a window first fills whole windows; what remains of each item is
    placed longest first into the window it fills most tightly. Ties keep the items' order.
    """
    pieces, used, rests = [], 0, []
    for item, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            pieces.append((item, start, capacity, used, 0))
            start, used = start + capacity, used + 1
        if length > start:
            rests.append((length - start, item, start))
    windows = OpenWindows(capacity)
    for length, item, start in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        window, room = windows.take_tightest(length) or (used, capacity)
        used += window == used
        pieces.append((item, start, length, window, capacity - room))
        windows.add(window, room - length)
    return pieces, used


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = WINDOW, end_id: int = END_OF_DOCUMENT,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every document ends
    with ``end_id``, so a null or empty text gives one piece of one token. Repeated rows are
    packed as often as they occur, and an empty table gives no rows. ``token_bytes`` holds
    the ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, tokens = word_encoder(tokenizer_path), [], 0
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces, used = best_fit_decreasing([len(ids) // 4 for _, ids in held], capacity)
            for at in range(0, len(pieces), 4096):
                rows = [(held[i][0], start, length, len(held[i][1]) // 4, sequence + window, offset,
                         held[i][1][4 * start:4 * (start + length)])
                        for i, start, length, window, offset in pieces[at:at + 4096]]
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                                  zip(zip(*rows), ARROW_PIECES)], schema=ARROW_PIECES)
            sequence += used

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                held.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= batch_tokens:
                    yield from flush()
                    held, tokens = [], 0
        if held:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in 4096-token sequences."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
