"""Pack tokenised documents into training sequences of a fixed length.

Packing is a cutting-stock problem over the histogram of piece lengths: a
pattern says how many pieces of each length class fill one sequence. A linear
program finds how often to use each pattern; new patterns come from a knapsack
dynamic program over the program's prices. The patterns' counts are rounded
down, the few pieces left over are packed greedily, and the pieces, ranked
within their length class, are dealt to the patterns' slots.

The histogram has a fixed number of classes, so the program's size does not
depend on the corpus; the work on documents and pieces runs on the executors.

Defined results: a null or empty text is one piece that holds the end token
alone; repeated rows are packed each; equal lengths are ranked by their place
in the input.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import keeps_columns, read_table, stored

SEQUENCE = 2048
END_TOKEN = 1
#: Tokens by which piece lengths are told apart when patterns are built.
GRAIN = 4


# A lower-case word of Latin letters, then ASCII punctuation. The tokenizer
# always parts the two, and byte-level pairs are merged within each alone.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class TokenBytes(dict):
    """Token ids of words as little-endian 32-bit integers.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are its words' ids in a row. Words are remembered up to a
    number of entries; plain words go straight to the tokenizer's merges.
    """

    def __init__(self, tokenizer_file: str, keep: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.keep = Tokenizer.from_file(tokenizer_file), keep
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := PLAIN_WORD.fullmatch(text.lower()):
            value = self._merged(plain[1]) + (self._merged(plain[2]) if plain[2] else b"")
        else:
            value = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < self.keep and len(word) <= 64:
            self[word] = value
        return value

    def _merged(self, part: str) -> bytes:
        value = self.parts.get(part)
        if value is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            value = b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters)])
            if len(self.parts) < self.keep and len(part) <= 64:
                self.parts[part] = value
        return value


def cut_into_pieces(docs: DataFrame, text: str, tokenizer_file: str, with_ids: bool) -> DataFrame:
    """One row per piece of at most ``SEQUENCE`` tokens.

    ``_part`` and ``_index`` number the pieces of a length class within the
    task that made them.
    """
    ids_column = ", ids array<int>" if with_ids else ""
    carried = [c for c in docs.columns if c != text]
    schema = "".join(f"`{name}` {kind}, " for name, kind in docs.dtypes if name != text)
    schema += "start long, length long, ids_crc32 long, doc_tokens long, _class int, _part int, _index long" + ids_column

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(tokenizer_file)
        end = np.array([END_TOKEN], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            rows, pieces, ids = [], [], []
            for row, content in enumerate(batch.column(batch.schema.get_field_index(text)).cast(pa.binary())):
                data = b"".join(map(tokens.__getitem__, (content.as_py() or b"").split())) + end
                total = len(data) // 4
                for start in range(0, total, SEQUENCE):
                    piece = data[4 * start : 4 * (start + SEQUENCE)]
                    length = len(piece) // 4
                    size = -(-length // GRAIN)
                    index = seen[size] = seen.get(size, -1) + 1
                    rows.append(row)
                    pieces.append((start, length, zlib.crc32(piece), total, size, part, index))
                    if with_ids:
                        ids.append(piece)
            columns = [batch.column(batch.schema.get_field_index(c)).take(pa.array(rows, pa.int64())) for c in carried]
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64()]
            columns += [pa.array(v, k) for v, k in zip(zip(*pieces, strict=True) if pieces else [[]] * 7, kinds, strict=True)]
            names = [*carried, "start", "length", "ids_crc32", "doc_tokens", "_class", "_part", "_index"]
            if with_ids:
                offsets = np.cumsum([0, *(len(p) // 4 for p in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(cut, schema)


@dataclass(frozen=True)
class Pattern:
    """Pieces of each size that fill one sequence, and how many such sequences."""

    copies: int
    counts: dict[int, int]


def best_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pieces of the highest total price that fit."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        if fitting:
            worth = value[room - sizes[:fitting]] + prices[:fitting]
            best = int(worth.argmax())
            if worth[best] > value[room - 1]:
                value[room], choice[room] = worth[best], best
                continue
        value[room] = value[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], counts


def exchange(inverse: np.ndarray, change: np.ndarray, column: int) -> None:
    """Update the inverse of a matrix in which ``column`` was replaced.

    ``change`` is the old inverse times the new column.
    """
    pivot = inverse[column] / change[column]
    inverse -= change[:, None] * pivot
    inverse[column] = pivot


def times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """A matrix times a vector in this thread alone.

    The linear-algebra library starts threads for it, which can hang in a
    process that has started others, as a Spark driver has.
    """
    return (matrix * vector).sum(axis=-1)


def first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A feasible start: the largest size left, filled up with the others left.

    Each pattern is used until one of its sizes runs out and is that size's
    column. Later patterns lack that size, so the columns, in that order, form
    a triangular matrix. Returns it, its inverse and the patterns' use.
    """
    left, open_ = demand.copy(), np.ones(len(sizes), bool)
    columns, use, order = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), []
    while open_.any():
        at = np.flatnonzero(open_)
        pattern = np.zeros(len(sizes))
        pattern[at] = best_filling(sizes[at], sizes[at] ** 1.05, capacity - sizes[at[-1]])[1]
        pattern[at[-1]] += 1
        lasts = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        ended = int(lasts.argmin())
        columns[:, ended], use[ended] = pattern, lasts[ended]
        left = np.maximum(left - pattern * use[ended], 0)
        open_[ended] = False
        order.append(ended)
    inverse = np.eye(len(sizes))
    for column in reversed(order):
        exchange(inverse, times(inverse, columns[:, column]), column)
    return columns, inverse, use


def fractional_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Column generation: patterns (columns) and how often to use each.

    Ends when no pattern improves the program, or when the number of
    sequences is proven to be within ``gap`` of the least possible. Patterns
    are priced near the prices that gave the best bound so far, at first each
    size's share of the capacity, since the program's own prices swing widely.
    """
    m = len(sizes)
    # A tiny change of the demand keeps the simplex method from cycling.
    right = demand * (1 + 1e-7 * np.random.default_rng(0).random(m))
    columns, inverse, use = first_patterns(sizes, right, capacity)
    center = sizes / capacity
    bound = times(right, center)
    while use.sum() > (1 + gap) * bound:
        prices = inverse.sum(axis=0)
        for weight in (0.1, 0.5, 1.0):
            near = np.maximum((1 - weight) * center + weight * prices, 0)
            worth, pattern = best_filling(sizes, near, capacity)
            if times(right, near) / worth > bound:
                center, bound = near / worth, times(right, near) / worth
            pattern[near <= 0] = 0
            if times(prices, pattern) > 1 + 1e-9:
                break
        else:
            break
        change = times(inverse, pattern)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        exchange(inverse, change, out)
        use = np.maximum(use - change * ratio[out], 0)
        use[out] = ratio[out]
    return columns, np.maximum(times(inverse, demand), 0)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold exactly the pieces of ``histogram`` (size to count)."""
    sizes = np.array(sorted(histogram))
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes])
    patterns = []
    columns, use = fractional_patterns(sizes, left.astype(float), capacity)
    for column, often in zip(columns.T.astype(int), use, strict=True):
        fits = min((left[i] // column[i] for i in np.flatnonzero(column)), default=0)
        copies = int(min(np.floor(often + 1e-6), fits))
        if copies:
            left = left - copies * column
            patterns.append(Pattern(copies, {int(sizes[i]): int(column[i]) for i in np.flatnonzero(column)}))
    while left.any():
        # The largest piece left, then whatever fills the rest best.
        counts, room = {}, capacity
        for i in range(len(sizes) - 1, -1, -1):
            taken = int(min(left[i], room // sizes[i]))
            if taken:
                counts[int(sizes[i])] = taken
                left[i] -= taken
                room -= taken * sizes[i]
        patterns.append(Pattern(1, counts))
    return patterns


def slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """For each run of ranks of a class: its sequences and slots.

    Rows are class, first rank, rank after the last, first sequence, pieces
    per sequence, and first slot.
    """
    rows, ranks, sequence = [], {}, 0
    for pattern in patterns:
        slot = 0
        for size, count in pattern.counts.items():
            first = ranks.get(size, 0)
            ranks[size] = first + count * pattern.copies
            rows.append((size, first, ranks[size], sequence, count, slot))
            slot += count
        sequence += pattern.copies
    return rows


@keeps_columns("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
def pack(docs: DataFrame, text: str, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Columns other than ``text`` are repeated for every piece. ``start`` counts
    the document's tokens before the piece, ``offset`` those before it in its
    sequence. With ``with_ids`` each piece carries its token ids.
    """
    spark = docs.sparkSession
    pieces = stored(cut_into_pieces(docs, text, tokenizer_file, with_ids), "token-pieces")
    counts = pieces.groupBy("_class", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_class", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # At most SEQUENCE / GRAIN classes.
    histogram = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("n").alias("n")).collect()}
    layout = spark.createDataFrame(
        slots(plan_patterns(histogram, SEQUENCE // GRAIN)),
        "_class int, _first long, _end long, _sequence long, _each long, _slot long",
    )
    rank = F.col("_before") + F.col("_index")
    nth = rank - F.col("_first")
    placed = (
        pieces.drop("ids").join(before, ["_class", "_part"])
        # A few rows per class: bounded by the number of classes, not the corpus.
        .join(F.broadcast(layout), "_class")
        .where((rank >= F.col("_first")) & (rank < F.col("_end")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
        .withColumn("_slot", F.col("_slot") + nth % F.col("_each"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset")
    carried = [c for c in pieces.columns if not c.startswith("_") and c != "ids"]
    if not with_ids:
        return placed.select(*carried, "sequence_id", offset)
    # The ids are much larger than the rest, so they move once, at the end.
    name = ["_class", "_part", "_index"]
    return placed.select(*name, "sequence_id", offset).join(pieces, name).select(*carried, "sequence_id", "offset", "ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
