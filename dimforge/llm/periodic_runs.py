"""Find and collapse stretches of a text in which words repeat periodically.

A run is a stretch of words with a smallest period, at least four periods and
six words long, that no neighbouring word extends. Short periods are found by
comparing every word with the one a fixed lag ahead. For longer ones, texts are
hashed at scales of 8, 16, 32 ... words: inside a run, the smallest hash of
every window comes back one period later, so two equal minima at a distance
that belongs to the scale are a seed. Seeds are extended word by word, so what
is reported is exact.

The words of many texts lie in one array, the longest texts first and each
followed by a word of its own that ends all runs; a scale reads only the texts
that are long enough for it.

Defined results: a null or empty text has no runs and collapses to an empty
text; repeated rows are judged each; an empty table gives an empty result. A
column of the input named as one of the results is replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.common import mix, smallest_in_windows

PERIODS = 4
SHORTEST = 6
#: Periods from here on are found by minima, shorter ones by their lag.
FIRST_SCALE = 8
#: Words that are searched at once; a longer text is searched alone.
TOGETHER = 1_000_000


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def equal_ahead(words: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words from two positions on are equal, going by ``step`` (1 or -1)."""
    part = lambda at, n: words[at : at + n] if step > 0 else words[max(0, at - n + 1) : at + 1][::-1]
    found, size = 0, 64
    while True:
        a, b = (part(p + step * found, size) for p in (first, second))
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        if len(other):
            return found + int(other[0])
        found += n
        if n < size:
            return found
        size *= 2


def scale_seeds(hashes: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """Distance and place of equal neighbouring minima, for periods from ``scale`` to twice that.

    ``hashes`` stand for the words from each position on, at least a period of them.
    """
    places, _ = smallest_in_windows(hashes, scale)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    order = np.argsort(hashes[places], kind="stable")
    values, places = hashes[places][order], places[order]
    distance = np.diff(places)
    at = np.flatnonzero((values[1:] == values[:-1]) & (distance >= scale) & (distance < 2 * scale))
    return sorted(zip(distance[at].tolist(), places[at].tolist(), strict=True))


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, by start and period.

    ``words`` holds the texts' words as numbers, each text followed by a number
    found nowhere else; ``lengths`` counts these, too, and falls.
    """
    found = []

    def keep(start: np.ndarray, length: np.ndarray, period: int) -> None:
        long = np.flatnonzero(length >= max(SHORTEST, PERIODS * period))
        found.append(np.stack([start[long], length[long], np.full(len(long), period)], axis=1))

    ends = np.cumsum(lengths)
    reaching = lambda n: int(ends[np.searchsorted(-lengths, -n, "left") - 1]) if len(lengths) and lengths[0] > n else 0
    for lag in range(1, FIRST_SCALE):
        part = words[: reaching(max(SHORTEST, PERIODS * lag))]
        start, end = stretches(part[lag:] == part[:-lag])
        keep(start, end - start + lag, lag)
    size, scale = 1, FIRST_SCALE
    part = words[: reaching(PERIODS * scale)]
    hashes = mix(part.astype(np.uint64) + np.uint64(1))
    while len(part):
        while size < 2 * scale:
            hashes = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
            size *= 2
        period, end = 0, 0
        for distance, place in scale_seeds(hashes, scale):
            if distance == period and place < end:
                continue
            before = equal_ahead(part, place - 1, place - 1 + distance, -1) if place else 0
            period, end = distance, place + equal_ahead(part, place, place + distance, 1)
            keep(np.array([place - before]), np.array([end - place + before + distance]), distance)
        scale *= 2
        part = words[: reaching(PERIODS * scale)]
        hashes = hashes[: max(0, len(part) - size + 1)]
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its smallest period.
    first = np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of every text, given as words, and the text without their repeats."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) + 1 for i in order], np.int64)
    parts = []
    for i in order:
        parts.append(np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i])))
        parts.append(np.array([-1]))
    words = np.concatenate(parts)
    ends = np.cumsum(lengths)
    words[ends - 1] = len(numbers) + np.arange(len(texts))
    runs = find_runs(words, lengths)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], [0, *ends])
    place = {i: n for n, i in enumerate(order)}
    for i, text in enumerate(texts):
        n = place[i]
        own = runs[bounds[n] : bounds[n + 1]]
        if not len(own):
            yield own, b" ".join(text)
            continue
        start = ends[n] - lengths[n]
        yield own - [start, 0, 0], b" ".join(compress(text, kept[start : ends[n] - 1].tolist()))


def find_periodic_runs(docs: DataFrame, text: str) -> DataFrame:
    """Runs of every document, and its text without repeated periods.

    Replaces ``text`` by ``runs`` (start, length and period in words, by start
    and period) and ``collapsed`` (the words that no run repeats, joined by
    single blanks). Words are parted by ASCII white space.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "runs", "collapsed")]
    given = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
        group, size = [], 0
        for value in texts.cast(pa.binary()):
            words = (value.as_py() or b"").split()
            if group and size + len(words) > TOGETHER:
                yield group
                group, size = [], 0
            group.append(words)
            size += len(words)
        yield group

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(batch.column(1)):
                runs, texts = zip(*search(group), strict=True) if group else ((), ())
                values = np.concatenate([np.zeros((0, 3), np.int64), *runs])
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(v) for v in values.T.copy()], fields=list(run)))
                rows = batch.column(0).slice(done, len(group))
                yield pa.RecordBatch.from_arrays([rows, lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "runs", "collapsed"])
                done += len(group)

    found = given.mapInArrow(collapse, f"row {dict(given.dtypes)['row']}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.select("row.*", "runs", "collapsed").drop("_")
