"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut a text between words that a space or line end parts, so each distinct word of a block of documents is encoded
and aligned once. Places where tokens of both end cut a word into groups, and every token of one side is linked
to every token of the other in its group.

For each linked pair of ids, a block holds compressed bitmaps of its documents: one of those with the pair, merged
from the bitmaps of the words that hold it, and one for each binary digit of how many further links a document has.
Counting their bits gives the pair's documents and links in the corpus. The counts return to the blocks, where
the bitmaps hand them on to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled
from panelcast.llm.tokens import tokenizer_file
from panelcast.llm.word_table import BLANK

# Bounds of a block of documents. A single longer document is a block of its own.
BLOCK_WORDS, BLOCK_DISTINCT, BLOCK_DOCUMENTS = 3_000_000, 300_000, 1 << 16
# A bitmap is kept as bits if over one in so many documents is in it, else as a list of places.
DENSE = 16
# Words that are encoded as one text; a call for each would take longer than its work.
JOINED_WORDS = 256
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

BLOCKS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
          "groups_sha256 string, pairs binary, bitmaps binary")
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """The two tokenizers of a worker: byte-level BPE ranks (A) and a SentencePiece model (B)."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.a_bytes[rank] = piece
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([*map(len, sizes)]) for sizes in (self.a_bytes, self.b_bytes))
        # Words part at a space or line end after another character, unless a piece reaches over that place.
        inside = {after for piece in pieces for before, after in zip(piece, piece[1:]) if before not in "▁ \n"}
        ends = "".join(sign for sign, own in ((" ", "▁"), ("\n", "\n")) if own not in inside)
        within = f"(?:(?![{ends}])[{BLANK}]+[^{BLANK}]*+)*+" if ends else ".*"
        # The standard library's patterns are thrice as fast here as the regex package's.
        self.words = re.compile(f"(?s)[{BLANK}]*+[^{BLANK}]++{within}|[{BLANK}]++").findall

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words by A and by B, and whether each word has any: one that B changes has none."""
        a, b, whole = [], [], []

        def add(some: list[str]) -> None:
            text = "".join(some)
            # B puts a space before each text. Where a text has none, it starts with a line end, which joins no space.
            pieces = self.b.encode(text.removeprefix(" "))[text[0] != " ":]
            if b"".join(map(self.b_bytes.__getitem__, pieces)) == text.encode():
                a.extend(self.a.encode_ordinary(text))
                b.extend(pieces)
                whole.extend([True] * len(some))
            elif len(some) == 1:
                whole.append(False)
            else:
                add(some[:len(some) // 2])
                add(some[len(some) // 2:])

        some: list[str] = []
        for word in words:
            some.append(word)
            if len(some) == JOINED_WORDS or word[-1].isspace():  # white space would join the next word's
                add(some)
                some = []
        if some:
            add(some)
        return np.array(a, np.int64), np.array(b, np.int64), np.array(whole, bool)


@cache
def worker_tokenizers(ranks_path: str, model_path: str) -> Tokenizers:
    """The worker's tokenizers, which stay from task to task."""
    return Tokenizers(ranks_path, model_path)


def spread_over(owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of the rows of each of ``count`` owners, for rows sorted by ``owner``."""
    sizes = np.bincount(owner, minlength=count)
    return np.cumsum(sizes) - sizes, sizes


def joined(left: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the equi-join of ``left`` (owners) with a side sorted by owner: places on the left and the right."""
    own = sizes[left]
    before = np.repeat(np.cumsum(own) - own, own)
    return np.repeat(np.arange(len(left)), own), np.repeat(starts[left], own) + np.arange(len(before)) - before


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(values[order], first)


class AlignedWords:
    """Distinct words with their tokens of both sides, groups and links."""

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        n, t = len(words), tokenizers
        ends = np.cumsum(np.fromiter((len(word.encode()) for word in words), np.int64, n))
        a, b, self.whole = t.encode(words)
        a_size = np.where(self.whole, np.diff(ends, prepend=0), 0)
        ends = np.cumsum(a_size)
        a_word, b_word = (np.searchsorted(ends, np.cumsum(size[ids])) for size, ids in ((t.a_size, a), (t.b_size, b)))
        a_end, b_end = np.cumsum(t.a_size[a]), np.cumsum(t.b_size[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        group_word = a_word[np.searchsorted(a_end, cuts)]
        self.n_a, self.n_b, self.n_groups = (np.bincount(side, minlength=n) for side in (a_word, b_word, group_word))
        links = np.bincount(a_group, minlength=len(cuts)) * np.bincount(b_group, minlength=len(cuts))
        self.n_links = np.zeros(n, np.int64)
        np.add.at(self.n_links, group_word, links)
        self.groups = self._texts(a, b, a_group, b_group, self.n_a + self.n_b)

        # Equal ids of a group count together, so that a long run of one token stays small.
        width = 1 << 32
        a, a_count = summed(a_group * width + a, np.ones(len(a), np.int64))
        b, b_count = summed(b_group * width + b, np.ones(len(b), np.int64))
        left, right = joined(a // width, *spread_over(b // width, len(cuts)))
        pairs, counts = (a[left] % width << 32) | b[right] % width, a_count[left] * b_count[right]
        self.pair_word, self.pairs, self.counts = group_word[a[left] // width], pairs, counts

    @staticmethod
    def _texts(a, b, a_group, b_group, sizes) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3;`` for each word: the decimal ids of its groups."""
        a_last, b_last = (np.diff(group, append=-1) != 0 for group in (a_group, b_group))
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = [
            b"%d|" % i if last else b"%d," % i for i, last in zip(a.tolist(), a_last.tolist())]
        parts[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = [
            b"%d;" % i if last else b"%d," % i for i, last in zip(b.tolist(), b_last.tolist())]
        parts, ends = parts.tolist(), np.cumsum(sizes)
        return [b"".join(parts[i:j]) for i, j in zip((ends - sizes).tolist(), ends.tolist())]


def pack_bitmap(pair: np.ndarray, place: np.ndarray, pairs: int, documents: int) -> list[np.ndarray]:
    """A bitmap of documents for each pair: sizes, bits of the dense ones, places of the others."""
    sizes = np.bincount(pair, minlength=pairs)
    dense = sizes * DENSE > documents
    bits = np.zeros((np.count_nonzero(dense), documents), bool)
    crowded = dense[pair]
    bits[(np.cumsum(dense) - 1)[pair[crowded]], place[crowded]] = True
    return [sizes.astype("<u4"), np.packbits(bits, axis=1), place[~crowded].astype("<u2")]


def unpack_bitmap(sizes: np.ndarray, bits: np.ndarray, places: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """(pair, place) of every bit that ``pack_bitmap`` was given."""
    dense = sizes.astype(np.int64) * DENSE > documents
    row, place = np.nonzero(np.unpackbits(bits, axis=1, count=documents)) if len(bits) else (np.zeros(0, int),) * 2
    pairs = np.arange(len(sizes))
    return (np.concatenate([pairs[dense][row], np.repeat(pairs[~dense], sizes[~dense])]),
            np.concatenate([place, places.astype(np.int64)]))


def pack_counts(pair: np.ndarray, place: np.ndarray, count: np.ndarray, pairs: int, documents: int) -> bytes:
    """Bitmaps of the documents with each pair, and of the binary digits of their further links."""
    import zstandard

    parts, rest = [pack_bitmap(pair, place, pairs, documents)], count - 1
    while (more := rest > 0).any():
        pair, place, rest = pair[more], place[more], rest[more]
        odd = rest % 2 == 1
        parts.append(pack_bitmap(pair[odd], place[odd], pairs, documents))
        rest = rest // 2
    body = b"".join(x.tobytes() for part in parts for x in part)
    return zstandard.ZstdCompressor(level=1).compress(np.array([documents, len(parts)], "<i8").tobytes() + body)


def bitmaps_of(packed: bytes, pairs: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """(weight, sizes, bits, places, documents) of each bitmap: a bit stands for ``weight`` links."""
    import zstandard

    body = zstandard.ZstdDecompressor().decompress(packed)
    (documents, parts), at = np.frombuffer(body, "<i8", 2).tolist(), 16
    for part in range(parts):
        sizes = np.frombuffer(body, "<u4", pairs, at)
        dense = sizes.astype(np.int64) * DENSE > documents
        rows, width, at = int(dense.sum()), -(-documents // 8), at + 4 * pairs
        bits, at = np.frombuffer(body, np.uint8, rows * width, at).reshape(rows, width), at + rows * width
        places = np.frombuffer(body, "<u2", int(sizes[~dense].sum(dtype=np.int64)), at)
        at += 2 * len(places)
        yield 1 << max(0, part - 1), sizes, bits, places, documents


class Block:
    """Documents as numbers of words, until the block is full."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.documents: list[tuple[int, np.ndarray]] = []
        self.words = 0

    def add(self, doc_id: int, words: list[str]) -> None:
        places = self.places
        for word in set(words).difference(places):
            places[word] = len(places)
        self.documents.append((doc_id, np.fromiter(map(places.__getitem__, words), np.uint32, len(words))))
        self.words += len(words)

    def full(self) -> bool:
        return (self.words >= BLOCK_WORDS or len(self.places) >= BLOCK_DISTINCT or len(self.documents) >= BLOCK_DOCUMENTS)

    def rows(self, name: int, tokenizers: Tokenizers) -> Iterator[pa.RecordBatch]:
        """One row per document, then one with the block's pairs and bitmaps."""
        import zstandard

        aligned, kinds = AlignedWords(list(self.places), tokenizers), pa.schema(ARROW)
        found, word, place, count = [], [], [], []
        for at, (doc_id, numbers) in enumerate(self.documents):
            if not len(numbers) or not aligned.whole[numbers].all():
                found.append((name, at, doc_id, 0, 0, 0, 0, "", None, None))
                continue
            groups = b"".join(map(aligned.groups.__getitem__, numbers.tolist()))[:-1]
            sums = [int(side[numbers].sum()) for side in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
            found.append((name, at, doc_id, *sums, hashlib.sha256(groups).hexdigest(), None, None))
            own, times = np.unique(numbers, return_counts=True)
            word.append(own)
            place.append(np.full(len(own), at))
            count.append(times)
        if word:
            word, place, count = map(np.concatenate, (word, place, count))
            order = np.argsort(aligned.pair_word, kind="stable")
            left, right = joined(word, *spread_over(aligned.pair_word, len(aligned.whole)))
            right = order[right]
            pairs, number = np.unique(aligned.pairs, return_inverse=True)
            keys, links = summed(number[right] * BLOCK_DOCUMENTS + place[left], count[left] * aligned.counts[right])
            used, pair = np.unique(keys // BLOCK_DOCUMENTS, return_inverse=True)
            bitmaps = pack_counts(pair, keys % BLOCK_DOCUMENTS, links, len(used), len(self.documents))
            found.append((name, None, None, None, None, None, None, None,
                          zstandard.ZstdCompressor(level=1).compress(pairs[used].tobytes()), bitmaps))
        for at in range(0, len(found), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in
                                              zip(zip(*found[at:at + 5000]), kinds)], schema=kinds)


ARROW = [(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
         for name, kind in (column.split() for column in BLOCKS.split(", "))]


def aligned_blocks(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Blocks of documents with their tokens counted and linked, and their pairs' bitmaps; computed once and stored."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block = worker_tokenizers(ranks_path, model_path), Block()
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                block.add(doc_id, tokenizers.words(f" {text}") if text else [])
                if block.full():
                    yield from block.rows(name, tokenizers)
                    name, block = name + 1, Block()
        yield from block.rows(name, tokenizers)

    return settled(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS))


def pair_rows(blocks: DataFrame) -> DataFrame:
    """(block, pair, documents, links) from the bits of each block's bitmaps."""
    import zstandard

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, pairs, bitmaps in zip(*(column.to_pylist() for column in batch.columns)):
                pairs = np.frombuffer(zstandard.ZstdDecompressor().decompress(pairs), np.int64)
                documents, links = None, np.zeros(len(pairs), np.int64)
                for weight, sizes, *_ in bitmaps_of(bitmaps, len(pairs)):
                    documents = sizes.astype(np.int64) if documents is None else documents
                    links += weight * sizes.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(pairs), name), pairs, documents, links)],
                                                 ["block", "pair", "documents", "links"])

    return blocks.where("pairs IS NOT NULL").select("block", "pairs", "bitmaps").mapInArrow(
        count, "block long, pair long, documents long, links long")


def corpus_counts(blocks: DataFrame) -> DataFrame:
    """(pair, documents, links, best) over the whole corpus; ``best`` marks the pairs of an A id that most documents hold."""
    pairs = pair_rows(blocks).groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    pairs = settled(pairs.withColumn("a", F.shiftright("pair", 32).cast("int")))
    # One row for each id of a vocabulary, so this side is always small.
    highest = pairs.groupBy("a").agg(F.max("documents").alias("highest"))
    return pairs.join(F.broadcast(highest), "a").select("pair", "documents", "links",
                                                        (F.col("documents") == F.col("highest")).alias("best"))


def token_pairs(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """(a, b, documents, links, best): how many documents link the ids ``a`` and ``b``, and how often."""
    counts = corpus_counts(aligned_blocks(docs, ranks_path, model_path))
    return counts.select(F.shiftright("pair", 32).cast("int").alias("a"),
                         F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"), "documents", "links", "best")


def align_documents(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its tokens, groups and links.

    ``n_best`` counts links whose pair is held by as many documents as any pair of its A id, and ``count_sum`` adds up the
    documents of each link's pair. A text that is null, empty or changed by a tokenizer has no tokens. Repeated rows stay
    repeated and count as documents of their own.
    """
    import zstandard

    blocks = aligned_blocks(docs, ranks_path, model_path)
    scores = pair_rows(blocks).select("block", "pair").join(corpus_counts(blocks), "pair").select("block", "pair", "documents", "best")

    def hand_on(scores: pa.Table, rows: pa.Table) -> pa.Table:
        postings = rows.filter(pa.compute.is_valid(rows["pairs"]))
        found = rows.filter(pa.compute.is_null(rows["pairs"])).sort_by("place")
        best, total = (np.zeros(len(found), np.int64) for _ in range(2))
        if len(postings):
            pairs = np.frombuffer(zstandard.ZstdDecompressor().decompress(postings["pairs"][0].as_py()), np.int64)
            order = np.argsort(scores["pair"].to_numpy())
            documents, is_best = (scores[name].to_numpy()[order].astype(np.int64) for name in ("documents", "best"))
            for weight, *bitmap in bitmaps_of(postings["bitmaps"][0].as_py(), len(pairs)):
                pair, place = unpack_bitmap(*bitmap)
                np.add.at(total, place, weight * documents[pair])
                np.add.at(best, place, weight * is_best[pair])
        return pa.table([*(found[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                         pa.array(best), pa.array(total), found["groups_sha256"]],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return scores.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(hand_on, DOCUMENT)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens by two public tokenizers, the links between them and how common these are."""
    return align_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                           tokenizer_file("piece_bpe_32k.model"))
