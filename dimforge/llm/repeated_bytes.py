"""Remove long byte strings that occur more than once in a corpus.

A byte goes if some string of ``THRESHOLD`` bytes that covers it also starts
anywhere else, in the same document or another. Strings are ranked by prefix
doubling: first at half the threshold, then as pairs of ranks that far apart,
which is the whole threshold. What is unique after the first rank is dropped.

The first rank need not look at every position. Among the half-length strings
inside a full-length one, the one with the smallest hash is its anchor; equal
strings have equal anchors. So only anchors are ranked, about one in a hundred
positions, each standing for the run of strings it is the anchor of. Runs
whose whole surroundings recur are settled at once; the others are compared
string by string with those that share their anchor.

Strings are compared by 64-bit hashes.

Defined results: a null text has no bytes; texts shorter than the threshold
lose nothing; repeated rows are documents of their own and so lose all of
their bytes if they reach the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import keeps_columns, mix, read_table, smallest_in_windows, stored

THRESHOLD = 400
#: Surroundings of one anchor that a task compares at once; more are compared
#: string by string across tasks.
TOGETHER = 20_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class StringHashes:
    """Polynomial hashes of any substring of a text, modulo 2**64."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text)
        if n >= len(StringHashes.powers):
            size = 2 * n + 1
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(StringHashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LETTERS[np.frombuffer(text, np.uint8)] * StringHashes.powers[:n], out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * StringHashes.inverses[:n]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * StringHashes.inverses[starts]


def anchors(text: bytes, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: anchor and surroundings (hashes), first and last start."""
    hashes, half = StringHashes(text), threshold // 2
    short = hashes.all_of(half)
    count = len(text) - threshold + 1
    at, _ = smallest_in_windows(short, threshold - half + 1)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    at = at[first]
    around = mix(hashes.of(first, last + threshold) + mix((at - first).astype(np.uint64) * np.uint64(2**32) + (last - first).astype(np.uint64)))
    return mix(short[at]), around, first, last


def runs_of(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"a": int(a), "b": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


RUNS = "array<struct<a:int,b:int>>"
RUN_TYPE = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def rank_anchors(numbered: DataFrame, threshold: int) -> DataFrame:
    """One row per anchor with its surroundings and document: where, and how long the run is."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(5)]
            for row, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = content.as_py()
                if text is None or len(text) < threshold:
                    continue
                anchor, around, first, last = anchors(text, threshold)
                order = np.argsort(around, kind="stable")
                bounds = np.flatnonzero(np.concatenate([[True], around[order][1:] != around[order][:-1]]))
                lead = order[bounds]
                out[0].append(np.full(len(lead), row))
                out[1].append(anchor[lead].view(np.int64))
                out[2].append(around[lead].view(np.int64))
                out[3].append((last - first + 1)[lead])
                out[4] += np.split(first[order].astype(np.int32), bounds[1:])
            flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out[:4]]
            offsets = np.cumsum([0, *map(len, out[4])]).astype(np.int32)
            starts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out[4]) if out[4] else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in flat[:3]), pa.array(flat[3], pa.int32()), starts],
                names=["_row", "anchor", "around", "length", "starts"],
            )

    return numbered.select("_row", "_data").mapInArrow(
        rank, "_row long, anchor long, around long, length int, starts array<int>"
    )


def surroundings(numbered: DataFrame, wanted: DataFrame, threshold: int) -> DataFrame:
    """The bytes around anchors, each taken from one document that has them."""
    per_row = wanted.groupBy("_row").agg(F.collect_list(F.struct("anchor", "around", "n", "length", "start")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (w["anchor"], w["around"], w["n"], text[w["start"] : w["start"] + w["length"] + threshold - 1])
                for text, items in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for w in items
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "around", "n", "bytes"]
            )

    joined = numbered.select("_row", "_data").join(per_row, "_row").select("_data", "wanted")
    return joined.mapInArrow(cut, "anchor long, around long, n long, bytes binary")


def compare_together(texts: DataFrame, threshold: int) -> DataFrame:
    """Strings that recur among the surroundings of one anchor, as runs of starts."""
    groups = texts.groupBy("anchor").agg(F.collect_list(F.struct("around", "n", "bytes")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, around, runs = [], [], []
            for name, group in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                members = group.as_py()
                hashes = [StringHashes(m["bytes"]).all_of(threshold) for m in members]
                _, where, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
                ends = np.cumsum([len(h) for h in hashes])
                for m, again in zip(members, np.split(count[where] > 1, ends[:-1]), strict=True):
                    if m["n"] == 1 and again.any():
                        anchor.append(name)
                        around.append(m["around"])
                        runs.append(runs_of(again))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(around, pa.int64()), pa.array(runs, RUN_TYPE)],
                names=["anchor", "around", "runs"],
            )

    return groups.select("anchor", "members").mapInArrow(compare, f"anchor long, around long, runs {RUNS}")


def compare_apart(texts: DataFrame, threshold: int) -> DataFrame:
    """The same for anchors with very many surroundings, one row per string."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [StringHashes(b).all_of(threshold) for b in batch.column(3).to_pylist()]
            sizes = np.array([len(h) for h in hashes], int)
            take = pa.array(np.repeat(np.arange(len(hashes)), sizes))
            at = np.concatenate([np.arange(n) for n in sizes]) if len(sizes) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(take) for i in range(3)), pa.array(at, pa.int32()),
                 pa.array(np.concatenate(hashes).view(np.int64) if hashes else np.zeros(0, np.int64))],
                names=["anchor", "around", "n", "at", "string"],
            )

    rows = texts.select("anchor", "around", "n", "bytes").mapInArrow(
        strings, "anchor long, around long, n long, at int, string long"
    )
    again = rows.groupBy("string").agg(F.count("*").alias("c")).where("c > 1").select("string")
    run = F.struct(F.col("at").alias("a"), F.col("at").alias("b"))
    return rows.where("n = 1").join(again, "string").groupBy("anchor", "around").agg(F.collect_list(run).alias("runs"))


def covered(starts: list[dict], size: int, threshold: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a string that starts in one of the runs."""
    edges = np.zeros(size + 1, np.int32)
    for item in starts:
        at = np.array(item["starts"])
        for run in item["runs"]:
            np.add.at(edges, at + run["a"], 1)
            np.add.at(edges, at + run["b"] + threshold, -1)
    return np.cumsum(edges[:-1]) > 0


@keeps_columns("_size", "_kept", "_spans")
def remove_repeats(docs: DataFrame, text: str = "text", threshold: int = THRESHOLD, key: str | None = None) -> DataFrame:
    """Add ``_size``, ``_kept`` (the remaining bytes) and ``_spans`` (removed ranges).

    ``key`` names a whole-number column that is never null and holds no value
    twice. Without one, rows are numbered and written once, as another read
    could number them otherwise; that costs a copy of the texts.
    """
    if key:
        numbered = docs.withColumn("_row", F.col(key).cast("long"))
    else:
        numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), *docs.columns), "numbered-documents")
    texts = numbered.select("_row", F.col(text).cast("binary").alias("_data"))
    ranked = stored(rank_anchors(texts, threshold), "anchors")
    first = F.min(F.struct("_row", F.element_at("starts", 1).alias("start"))).alias("first")
    kinds = stored(
        ranked.groupBy("anchor", "around", "length").agg(F.sum(F.size("starts")).alias("n"), first)
        .join(ranked.groupBy("anchor").agg(F.sum(F.size("starts")).alias("all")).where("all > 1"), "anchor"),
        "surroundings",
    )
    whole = kinds.where("n > 1").select(
        "anchor", "around", F.array(F.struct(F.lit(0).alias("a"), (F.col("length") - 1).alias("b"))).alias("runs")
    )
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("open"))
    wanted = kinds.join(several.where("kinds > 1 and open > 0"), "anchor").select(
        "anchor", "around", "n", "length", "kinds", "first._row", "first.start"
    )
    together = surroundings(texts, wanted.where(F.col("kinds") <= TOGETHER), threshold)
    apart = surroundings(texts, wanted.where(F.col("kinds") > TOGETHER), threshold)
    repeated = whole.union(compare_together(together, threshold))
    if wanted.where(F.col("kinds") > TOGETHER).take(1):
        repeated = repeated.union(compare_apart(apart, threshold))
    per_row = (
        ranked.select("_row", "anchor", "around", "starts")
        .join(repeated, ["anchor", "around"])
        .groupBy("_row")
        .agg(F.collect_list(F.struct("starts", "runs")).alias("_repeats"))
    )
    joined = numbered.join(per_row, "_row", "left").drop("_row")
    carried = joined.columns[:-1]
    schema = ", ".join(f"`{n}` {k}" for n, k in joined.select(carried).dtypes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, spans = [], [], []
            for data, repeats in zip(batch.column(carried.index(text)).cast(pa.binary()), batch.column(len(carried)), strict=True):
                data, repeats = data.as_py() or b"", repeats.as_py()
                sizes.append(len(data))
                gone = covered(repeats, len(data), threshold) if repeats else np.zeros(len(data), bool)
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if repeats else data)
                spans.append(runs_of(gone) if repeats else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carried)], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, RUN_TYPE)],
                names=[*carried, "_size", "_kept", "_spans"],
            )

    return joined.mapInArrow(cut, f"{schema}, _size long, _kept binary, _spans {RUNS}")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to repeated strings, with a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeats(docs, key="doc_id")
    return found.select(
        "doc_id",
        F.col("_size").alias("n_bytes"),
        (F.col("_size") - F.octet_length("_kept")).alias("n_removed"),
        F.size("_spans").cast("long").alias("n_spans"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )
