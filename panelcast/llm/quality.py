"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what the lines beside it look like and whether
its neighbours are good decide; forward-backward gives each line's chance of being good, and their
length-weighted mean, calibrated on the documents used for fitting, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus

# Labelled documents the model is fitted on at most, taken in the order of a hash of their ids.
FITTED_DOCUMENTS = 4000
KEEP_FROM = 0.7
STEPS, LEARNING_RATE, PENALTY = 120, 0.1, 1e-3
# Bytes of text whose line features a task computes together.
CHUNK_BYTES = 1 << 22

NEWLINE, SPACE, FULL_STOP = 10, 32, 46
# Kinds of bytes whose share of a line is a feature; bytes from 128 on are parts of letters beyond ASCII.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "sentence": b".,;:'\"()-",
    "shout": b"!?",
    "rule": b"|_=~<>[]{}\\/",
    "sign": b"#$%&*+@^`",
}
LOOKUPS = [np.isin(np.arange(256), list(kind)).astype(np.uint8) for kind in BYTE_KINDS.values()]
LINE_FEATURES = len(LOOKUPS) + 5


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length, lines per text) of every line of the texts; an empty text has one empty line.

    A text's lines have the same features whatever other texts are given with it.
    """
    chunk = np.cumsum([len(text) for text in texts]) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    parts = [_chunk_features(texts[i:j]) for i, j in zip(cuts, cuts[1:])]
    features, length, lines = (np.concatenate(columns) for columns in zip(*parts))
    return features, length, lines


def _chunk_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lines = np.searchsorted(ends, np.cumsum([len(text) + 1 for text in texts]) - 1) + 1
    lines = np.diff(lines, prepend=0)
    length = (ends - starts).astype(float)
    share = np.maximum(length, 1)
    columns = [np.add.reduceat(lookup[data], starts, dtype=np.int64) / share for lookup in LOOKUPS]

    # A word's code mixes its bytes with their places, so an immediately repeated word shows as an equal code.
    breaks = np.flatnonzero((data == SPACE) | (data == NEWLINE))
    first = np.concatenate(([0], breaks[:-1] + 1))
    places = np.arange(len(data), dtype=np.uint64) - np.repeat(first, breaks - first + 1).astype(np.uint64)
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (places * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    mixed[breaks] = 0
    codes = np.add.reduceat(mixed, first)
    repeated = np.concatenate(([False], (codes[1:] == codes[:-1]) & (codes[1:] != 0)))
    sizes = np.array([len(text) + 1 for text in texts])
    repeated[np.searchsorted(first, np.cumsum(sizes) - sizes)] = False
    word_line = np.searchsorted(ends, first)
    words = np.maximum(np.bincount(word_line, minlength=len(ends)), 1)
    columns += [np.bincount(word_line, repeated, minlength=len(ends)) / words, np.log1p(length) / 5,
                np.minimum(share / words, 30) / 10, (data[np.maximum(ends - 1, 0)] == FULL_STOP).astype(float),
                (length == 0).astype(float)]
    return np.stack(columns, axis=1), length, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in its text (zeros at the ends), and a one."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    last = np.cumsum(lines) - 1
    before[last - lines + 1], after[last] = 0, 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def chain_marginals(scores: np.ndarray, bonds: np.ndarray, lines: np.ndarray,
                    share: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good), and the expected sum of ``share`` of texts by (state, next state), by forward-backward.

    ``scores`` is each line's log-odds of being good; ``bonds`` [2, 2] scores neighbouring states.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    alive = np.searchsorted(-lines[order], -np.arange(1, lines.max() + 1), side="right")
    emit = np.exp(np.stack([-scores, scores], axis=1).clip(-30, 30) / 2)
    link = np.exp(bonds)
    ahead, behind = np.zeros_like(emit), np.ones_like(emit)
    for t, n in enumerate(alive):
        at = first[:n] + t
        ahead[at] = emit[at] * (ahead[at - 1] @ link if t else 1)
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    pairs, share = np.zeros((2, 2)), np.ones(len(lines)) if share is None else share[order]
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        back = emit[at] * behind[at]
        both = ahead[at - 1][:, :, None] * link * back[:, None, :]
        pairs += (both * (share[:alive[t]] / both.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
        behind[at - 1] = back @ link.T
        behind[at - 1] /= behind[at - 1].sum(axis=1, keepdims=True)
    good = ahead * behind
    return good[:, 1] / good.sum(axis=1), pairs


@dataclass(frozen=True)
class LineField:
    """A fitted field: feature weights, neighbour bonds and the calibration of document scores."""

    weights: np.ndarray
    bonds: np.ndarray
    slope: float
    offset: float

    def line_quality(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean over each text's lines of the chance that the line is good."""
        features, length, lines = line_features(texts)
        good, _ = chain_marginals(with_neighbours(features, lines) @ self.weights, self.bonds, lines)
        starts, weight = np.cumsum(lines) - lines, length + 1
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.line_quality(texts) + self.offset)))


class Adam:
    """Gradient ascent with a step size of its own for every parameter."""

    def __init__(self, size: int):
        self.mean, self.square, self.steps = np.zeros(size), np.zeros(size), 0

    def step(self, gradient: np.ndarray, rate: float = LEARNING_RATE) -> np.ndarray:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        return rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def fit_line_field(texts: list[bytes], labels: list[int]) -> LineField:
    """Fit the field on texts whose lines take their document's label, then calibrate document scores.

    Without both labels among the texts there is nothing to tell apart, and every score is the share of label 1
    (one half without texts).
    """
    good = np.asarray(labels, float)
    width = 3 * LINE_FEATURES + 1
    if not 0 < good.sum() < len(good):
        return LineField(np.zeros(width), np.zeros((2, 2)), 0.0, (30.0 if good.all() else -30.0) if len(good) else 0.0)
    features, length, lines = line_features(texts)
    inputs, target = with_neighbours(features, lines), np.repeat(good, lines)
    # Each document counts as much as another of its label, and both labels count alike.
    share = np.where(good > 0, 0.5 / good.sum(), 0.5 / (len(good) - good.sum())) / lines
    seen = np.bincount(good.astype(int), (lines - 1) * share, minlength=2)
    weights, bonds, move = np.zeros(width), np.zeros((2, 2)), Adam(width + 4)
    for _ in range(STEPS):
        chance, pairs = chain_marginals(inputs @ weights, bonds, lines, share)
        pull = inputs.T @ ((target - chance) * np.repeat(share, lines)) - PENALTY * weights
        tie = np.diag(seen) - pairs - PENALTY * bonds
        change = move.step(np.concatenate([pull, tie.ravel()]))
        weights, bonds = weights + change[:width], np.clip(bonds + change[width:].reshape(2, 2), -2, 2)
    quality = LineField(weights, bonds, 1.0, 0.0).line_quality(texts)
    line, move, share = np.array([1.0, 0.0]), Adam(2), share * lines
    for _ in range(4 * STEPS):
        miss = (good - 1 / (1 + np.exp(-(line[0] * quality + line[1])))) * share
        line = line + move.step(np.array([miss @ quality, miss.sum()]) - PENALTY * np.array([line[0], 0]))
    return LineField(weights, bonds, float(line[0]), float(line[1]))


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = FITTED_DOCUMENTS) -> LineField:
    """The field fitted on at most ``at_most`` documents with a label of 0 or 1, chosen by a hash of their ids."""
    chosen = (labels.where("quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most))
    rows = (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda row: (row.doc_id, row.quality, row.text))
    return fit_line_field([bytes(row.text) for row in rows], [row.quality for row in rows])


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 for its ``text``, replacing one of that name.

    The whole text counts; a null one scores like an empty one. Rows and other columns stay as they are.
    """
    docs = docs.drop("quality_score")

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in texts:
            held, size, found = [], 0, []
            for text in column:
                held.append(text or b"")
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    found.append(field.score(held))
                    held, size = [], 0
            yield pd.Series(np.concatenate([*found, field.score(held) if held else []]))

    return docs.withColumn("quality_score", scored(F.col("text").cast("binary")))


def keep_good(docs: DataFrame, field: LineField, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``keep_from``, with their columns as they were."""
    columns = [F.col(f"`{name}`") for name in docs.columns]
    return score_quality(docs, field).where(F.col("quality_score") >= keep_from).select(*columns)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set apart for judging: a quarter of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, and whether it is kept, from labels outside the held-out quarter."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    field = fit_quality(docs, read_corpus(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, field).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
