"""Document quality from a linear-chain model over lines.

A conditional random field labels every line good or bad from its own
features, those of the lines beside it, and its neighbours' labels. The
probability of each line being good, weighted by the line's length, adds up to
the document's quality; a logistic fit turns that into the chance of the label.

The field is fitted on at most ``TRAINING_DOCUMENTS`` labelled documents,
picked by a hash of their id; every document is scored on its whole text.

Defined results: a null or empty text is one empty line and gets a score like
any other; without labelled rows of both kinds every score is 0.5; repeated
rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_table

TRAINING_DOCUMENTS = 3_000
ACCEPTED = 0.3

SYMBOLS = b"#*$%&|<>=~^\\{}[]"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
DIGITS = b"0123456789"
N_FEATURES = 9


def line_features(text: bytes) -> list[tuple[float, ...]]:
    """Features of every line, each between 0 and about 1."""
    rows, seen = [], set()
    for line in text.split(b"\n"):
        words = line.split()
        n = len(words)
        size = len(line) or 1
        count = lambda letters, line=line: len(line) - len(line.translate(None, letters))
        capitals = count(CAPITALS)
        rows.append((
            min(1.0, count(SYMBOLS) / (n or 1)),
            capitals / (capitals + count(SMALL) or 1),
            1 - len(set(words)) / n if n else 0.0,
            min(1.0, 3 * count(DIGITS) / size),
            min(1.0, 2 * count(b"!?") / (n or 1)),
            min(1.0, n / 20),
            min(1.0, size / (n or 1) / 20),
            float(n == 0),
            float(n > 3 and line in seen),
        ))
        seen.add(line)
    return rows


@dataclass
class Chains:
    """Lines of several documents, stored step by step.

    Documents are sorted by falling number of lines, so the documents that
    still have a line at a step come first and each step is one slice.
    """

    inputs: np.ndarray
    slices: list[slice]
    document: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Chains:
        features = [np.array(line_features(t), np.float32) for t in texts]
        order = np.argsort([-len(f) for f in features], kind="stable")
        counts = np.array([len(features[i]) for i in order])
        edge = np.zeros((1, N_FEATURES), np.float32)
        wide = []
        for i in order:
            own = np.concatenate([edge, features[i], edge])
            wide.append(np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(own) - 2, 1), np.float32)]))
        step = np.concatenate([np.arange(n) for n in counts])
        document = np.repeat(order, counts)
        by_step = np.argsort(step, kind="stable")
        ends = np.cumsum(np.bincount(step))
        slices = [slice(int(a), int(b)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        lengths = np.concatenate([[len(line) + 1 for line in texts[i].split(b"\n")] for i in order])
        return cls(np.concatenate(wide)[by_step], slices, document[by_step], lengths[by_step])


@dataclass
class LineField:
    """Weights of the field and of the logistic fit on top of it."""

    unary: np.ndarray
    pair: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each line being good, and of each pair of labels.

        The pairs belong to a line and the line after it.
        """
        local = np.stack([np.zeros(len(chains.inputs)), np.clip(chains.inputs @ self.unary, -30, 30)], axis=1)
        local = np.exp(local - local.max(axis=1, keepdims=True))
        moves = np.exp(self.pair - self.pair.max())
        ahead, behind = local.copy(), np.ones_like(local)
        for now, then in zip(chains.slices[1:], chains.slices, strict=False):
            n = now.stop - now.start
            ahead[now] *= ahead[then][:n] @ moves
            ahead[now] /= ahead[now].sum(axis=1, keepdims=True)
        pairs = np.zeros((len(local), 2, 2))
        for now, then in zip(reversed(chains.slices[1:]), reversed(chains.slices[:-1]), strict=True):
            n = now.stop - now.start
            part = slice(then.start, then.start + n)
            later = local[now] * behind[now]
            behind[part] = later @ moves.T
            behind[part] /= behind[part].sum(axis=1, keepdims=True)
            both = ahead[part][:, :, None] * moves * later[:, None, :]
            pairs[part] = both / both.sum(axis=(1, 2), keepdims=True)
        good = ahead * behind
        return good[:, 1] / good.sum(axis=1), pairs

    def quality(self, chains: Chains, documents: int) -> np.ndarray:
        """Length-weighted chance of good lines per document, as log-odds."""
        good, _ = self.marginals(chains)
        share = np.bincount(chains.document, good * chains.lengths, documents)
        share = np.clip(share / np.bincount(chains.document, chains.lengths, documents), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.slope * self.quality(Chains.of(texts), len(texts)) - self.shift))


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent; a document's lines bear its label.

    Every document, and each of the two labels, has the same total weight.
    """
    field = LineField(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)), slope=0.0)
    if len(set(labels.tolist())) < 2:
        return field
    chains = Chains.of(texts)
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weight = (share / np.bincount(chains.document) / len(texts))[chains.document]
    target = labels[chains.document]
    follows = np.zeros(len(target), bool)
    for now, then in zip(chains.slices[1:], chains.slices, strict=False):
        follows[then.start : then.start + now.stop - now.start] = True
    same = np.zeros((len(target), 2, 2))
    same[follows, target[follows], target[follows]] = 1
    flat = np.zeros(len(field.unary) + 4)
    first, second = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        good, pairs = field.marginals(chains)
        slope = np.concatenate([
            (weight * (target - good)) @ chains.inputs, (weight[:, None, None] * (same - pairs)).sum(axis=0).ravel()
        ]) - decay * flat
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        flat = flat + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        field.unary, field.pair = flat[:-4], flat[-4:].reshape(2, 2)
    odds = field.quality(chains, len(texts))
    design, line = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(curve, design.T @ (labels - chance) - 1e-2 * line)
    field.slope, field.shift = max(float(line[0]), 1e-3), float(line[1])
    return field


def fit_on(labelled: DataFrame, key: str, text: str, label: str, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit on at most ``documents`` rows of ``labelled``, picked by hash."""
    rows = (
        labelled.where(F.col(label).isNotNull())
        .select(F.xxhash64(key).alias("h"), key, text, F.col(label).cast("int").alias("label"))
        .orderBy("h", key)
        .limit(documents)
        .collect()
    )
    return fit([(r[text] or "").encode() for r in rows], np.array([r["label"] for r in rows], int))


def quality_score(text: Column, field: LineField) -> Column:
    """Chance, from 0 to 1, that a text is of good quality."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            data = [t.encode() for t in texts]
            parts = [field.scores(data[i : i + 500]) for i in range(0, len(data), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    picked = (
        read_table(spark, folder, "labels")
        .where(~held_out & F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    # At most TRAINING_DOCUMENTS rows.
    field = fit_on(docs.join(F.broadcast(picked), "doc_id"), "doc_id", "text", "quality")
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), field).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )
