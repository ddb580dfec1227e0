"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

Tasks split texts into words and number each word by its place in the word list of its block of documents. The lists are dealt
out by word, each distinct word is encoded once where all its copies meet, and the ids return to their blocks by
position. There, each document's ids and, through the table of pieces, its text are put together again. Texts cross the
network once, as compressed word numbers.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus
from panelcast.llm.tokens import load_tokenizer, tokenizer_file

# Bounds of a block of documents that share a word list; a single longer document is a block of its own.
BLOCK_WORDS, BLOCK_DISTINCT = 8_000_000, 600_000
# Plain words that are encoded as one text; a call for each would take longer than its work.
JOINED_WORDS = 256
# Letters after which a full stop or comma is certain to be a piece of its own.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
SPACE = 32
# White space as the tokenizer's own split pattern knows it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def worker_tokenizer(path: str):
    """The worker's tokenizer of a file. Like what is derived from it below, it stays from task to task."""
    return load_tokenizer(path)


@cache
def word_splitter(path: str):
    """A function that cuts texts only where the byte-level tokenizer cuts them too.

    A word takes one space before it along. Special tokens stand alone, since they end the text around them.
    """
    special = [re.escape(token.content) for token in worker_tokenizer(path).get_added_tokens_decoder().values()]
    words = re.compile(f" ?[{LATIN}]++(?=[.,])| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
    fence = re.compile(f"({'|'.join(special)})") if special else None

    def split(text: str) -> list[str]:
        parts = fence.split(text) if fence and "<|" in text else [text]
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else words.findall(part))]

    return split


@cache
def piece_table(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer = worker_tokenizer(path)
    signs = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in signs]
    byte_of = {chr(sign): sign for sign in signs} | {chr(256 + i): byte for i, byte in enumerate(rest)}
    return [bytes(map(byte_of.__getitem__, tokenizer.id_to_token(i) or "")) for i in range(tokenizer.get_vocab_size())]


def numbered_words(docs: DataFrame, tokenizer_path: str, buckets: int) -> DataFrame:
    """One row per document with its word numbers, and one per block and bucket with the words of that bucket.

    A block is named by a checksum of what it holds, so a task that runs again gives the same names.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, packer = word_splitter(tokenizer_path), zstandard.ZstdCompressor(level=1)
        places: dict[str, int] = {}
        held, total, name = [], 0, 0

        def block() -> Iterator[pa.RecordBatch]:
            words = list(places)
            bucket = np.fromiter((zlib.crc32(word.encode("utf-8")) % buckets for word in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            lists = [order[i:j] for i, j in zip(cuts, [*cuts[1:], len(order)])]
            for kind, rows in ((None, held), (0, lists)):
                for at in range(0, len(rows), 1000):
                    some = rows[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(some), pa.int64()),
                        pa.array([None if kind is None else int(bucket[part[0]]) for part in some], pa.int64()),
                        pa.array([part[0] if kind is None else None for part in some], pa.int64()),
                        pa.array([part[1] if kind is None else packer.compress(part.astype("<u4").tobytes())
                                  for part in some], pa.binary()),
                        pa.array([None if kind is None else packer.compress(json.dumps([words[i] for i in part]).encode())
                                  for part in some], pa.binary())], ["block", "bucket", "doc_id", "numbers", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split(text.as_py() or "")
                for word in set(words).difference(places):
                    places[word] = len(places)
                numbers = np.fromiter(map(places.__getitem__, words), "<u4", len(words)).tobytes()
                name = int.from_bytes(hashlib.blake2b(numbers + str((name, doc_id)).encode(), digest_size=8).digest(),
                                      "little", signed=True)
                held.append((doc_id, packer.compress(numbers)))
                total += len(words)
                if total >= BLOCK_WORDS or len(places) >= BLOCK_DISTINCT:
                    yield from block()
                    places, held, total = {}, [], 0
        if held:
            yield from block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        number, "block long, bucket long, doc_id long, numbers binary, words binary")


class PieceEncoder:
    """Ids of words as ``word_splitter`` cuts them."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # Only the first piece of a word with a space before it holds that space.
        self.starts = np.zeros(tokenizer.get_vocab_size(), bool)
        self.starts[[i for piece, i in tokenizer.get_vocab().items() if piece.startswith(chr(256 + SPACE))]] = True

    def _single(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, words: list[str]) -> dict[str, list[int]]:
        plain = [word for word in words if word[0] == " " and word[1:].isalpha()]
        known = {}
        for at in range(0, len(plain), JOINED_WORDS):
            some = plain[at:at + JOINED_WORDS]
            ids, = self._single(["".join(some)])
            starts = np.flatnonzero(self.starts[ids]).tolist()
            known.update(zip(some, [ids[i:j] for i, j in zip(starts, [*starts[1:], len(ids)])]
                             if len(starts) == len(some) else self._single(some)))
        rest = [word for word in words if word not in known]
        return known | dict(zip(rest, self._single(rest)))


@cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(worker_tokenizer(path))


def encoded_words(numbered: DataFrame, tokenizer_path: str) -> DataFrame:
    """(block, numbers, ids): the word lists with the ids of their words, each distinct word of a bucket encoded once.

    ``ids`` packs the words' id counts and then all their ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        packer, unpacker = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        now, known = None, {}
        for batch in batches:
            packed = []
            for bucket, words in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                if bucket != now:
                    now, known = bucket, {}
                words = json.loads(unpacker.decompress(words))
                known.update(encoder.encode([word for word in words if word not in known]))
                ids = [known[word] for word in words]
                flat = [len(found) for found in ids] + [i for found in ids for i in found]
                packed.append(packer.compress(np.array(flat, "<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(packed, pa.binary())],
                                             ["block", "numbers", "ids"])

    parts = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = numbered.where("bucket IS NOT NULL").select("block", "bucket", "numbers", "words")
    return lists.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(
        encode, "block long, numbers binary, ids binary")


def encode_documents(docs: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for each row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` is the text that they decode to. With
    ``digests`` both give way to the SHA-256 of the comma-joined decimal ids and of the decoded text. A null or empty text has no
    ids. Repeated rows stay repeated. ``docs`` is read twice and must give the same rows in the same partitions
    both times, as a stored table does; a word without ids stops the job.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = numbered_words(docs, tokenizer_path, 2 * parts)
    table = encoded_words(numbered, tokenizer_path).select("block", F.lit(0).alias("kind"), F.lit(None).cast("long")
                                                           .alias("doc_id"), "numbers", "ids")
    texts = numbered.where("bucket IS NULL").select("block", F.lit(1).alias("kind"), "doc_id", "numbers",
                                                    F.lit(None).cast("binary").alias("ids"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, unpacker = piece_table(tokenizer_path), zstandard.ZstdDecompressor()
        now, ids_of, text_of, counts = None, [], [], np.zeros(0, np.int64)

        def unpack(packed: bytes) -> np.ndarray:
            return np.frombuffer(unpacker.decompress(packed), "<u4")

        for batch in batches:
            found = []
            for block, doc_id, numbers, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if block != now:
                    now, ids_of, text_of, counts = block, [], [], np.zeros(0, np.int64)
                numbers = unpack(numbers)
                if ids is not None:
                    more = int(numbers.max()) + 1 - len(ids_of)
                    if more > 0:
                        ids_of += [None] * more
                        text_of += [None] * more
                        counts = np.concatenate([counts, np.zeros(more, np.int64)])
                    flat = unpack(ids)
                    counts[numbers] = flat[:len(numbers)]
                    ends = len(numbers) + np.cumsum(flat[:len(numbers)], dtype=np.int64)
                    values = flat.tolist()
                    for place, start, end in zip(numbers.tolist(), (ends - flat[:len(numbers)]).tolist(), ends.tolist()):
                        own = values[start:end]
                        text_of[place] = b"".join([pieces[i] for i in own])
                        ids_of[place] = (",".join(map(str, own)).encode() if digests
                                         else np.array(own, "<u4").tobytes())
                    continue
                places = numbers.tolist()
                joined = (b"," if digests else b"").join([ids_of[i] for i in places])
                decoded = b"".join([text_of[i] for i in places]).decode("utf-8", "replace")
                if digests:
                    joined = hashlib.sha256(joined).hexdigest()
                    decoded = hashlib.sha256(decoded.encode("utf-8")).hexdigest()
                found.append((doc_id, int(counts[numbers].sum()), joined, decoded))
            if found:
                kinds = (pa.int64(), pa.int64(), pa.string() if digests else pa.binary(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                                                 ["doc_id", "n_tokens", "ids", "decoded"])

    return (table.union(texts).repartition(parts, "block").sortWithinPartitions("block", "kind")
            .select("block", "doc_id", "numbers", "ids")
            .mapInArrow(assemble, f"doc_id long, n_tokens long, ids {'string' if digests else 'binary'}, decoded string"))


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens and the digests of its ids and of the text that they decode to."""
    found = encode_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), digests=True)
    return found.toDF("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
