"""Find and remove benchmark passages in a training corpus.

The benchmark's items go into a suffix automaton over words. Each document is
streamed through it: the automaton's state gives the longest run of words
ending here that some item contains. Runs as long as a window are hits.

A window is ``window`` consecutive words of an item; an item with fewer words,
but not none, is one window itself. Words are compared without ASCII case and
punctuation.

A benchmark larger than ``BLOCK_WORDS`` is worked through in blocks, so the
automaton that each worker holds has a bounded size.

Defined results: null and empty texts have no words and no hits; an item
without an id marks words but is not listed; repeated rows are judged each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import WORD_BYTES, keeps_columns, normalised_words, read_table, stored

WINDOW = 10
#: Words of benchmark items that one automaton holds.
BLOCK_WORDS = 200_000

HITS = "array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>"


class PhraseAutomaton:
    """Suffix automaton of all items with the windows' items at its states."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window, self.ids = window, {}
        self.step, self.link, self.length = [{}], [-1], [0]
        self.whole: dict[int, tuple[int, set]] = {}
        self.owners: dict[int, set] = {}
        texts = [(name, [self.ids.setdefault(w, len(self.ids)) for w in normalised_words(t)]) for name, t in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(words), window) for _, words in texts if words), default=window)
        for name, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self._of_length(self.step[state][word], window)
                if i >= window - 1:
                    self.owners.setdefault(state, set()).add(name)
            if 0 < len(words) < window:
                self.whole.setdefault(state, (len(words), set()))[1].add(name)

    def _extend(self, last: int, word: int) -> int:
        step, link, length = self.step, self.link, self.length
        if word in step[last]:
            known = step[last][word]
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = self._state({}, -1, length[last] + 1)
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last < 0:
            link[new] = 0
        else:
            known = step[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        twin = self._state(dict(self.step[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = twin
            last = self.link[last]
        return twin

    def _state(self, step: dict, link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _of_length(self, state: int, length: int) -> int:
        """The state of the suffix with ``length`` words, if the state's are longer."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def search(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Last word, number of words and items of every window found."""
        step, link, length = self.step, self.link, self.length
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            if matched >= self.window:
                yield i, self.window, self.owners[self._of_length(state, self.window)]
            if self.whole:
                suffix, longest = state, matched
                while suffix > 0:
                    if suffix in self.whole and self.whole[suffix][0] <= longest:
                        yield i, *self.whole[suffix]
                    suffix = link[suffix]
                    longest = length[suffix]

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged ranges of hit words, and the items found.

        Only stretches of words that items use can hold a window, so the rest
        is skipped.
        """
        found, items = [], set()
        if len(words) < self.shortest:
            return found, items
        ids = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        for a, b in zip(starts, ends, strict=True):
            if b - a < self.shortest:
                continue
            for i, n, names in self.search(ids[a:b].tolist()):
                found.append([int(a) + i - n + 1, int(a) + i])
                items |= names
        return merged(found), items


def merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of bounded size, one in memory at a time."""
    block, words = [], 0
    for name, content in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        content = (content or "").encode()
        size = len(normalised_words(content))
        if block and words + size > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((name, content))
        words += size
    yield block


@keeps_columns("_n_words", "_hits", "_items")
def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = WINDOW, keep_text: bool = True,
) -> DataFrame:
    """Add ``_n_words``, ``_hits`` and ``_items`` to every document.

    ``_hits`` holds ranges of hit words with their place in the text's bytes,
    ``_items`` the ids of the items found.
    """
    spark = docs.sparkSession
    found = docs.select(
        "*",
        F.lit(0).cast("long").alias("_n_words"),
        F.expr(f"cast(array() as {HITS})").alias("_hits"),
        F.expr("cast(array() as array<string>)").alias("_items"),
    )
    at = found.columns.index(text)
    for number, block in enumerate(item_blocks(benchmark, item, item_text)):
        if number:
            found = stored(found, "benchmark-hits")
        items = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            automaton = PhraseAutomaton(items.value, window)
            for batch in batches:
                n_words, hits, names = [], batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
                for row, content in enumerate(batch.column(at).cast(pa.binary())):
                    content = content.as_py() or b""
                    words = normalised_words(content)
                    n_words.append(len(words))
                    ranges, found_items = automaton.hits(words)
                    if ranges:
                        ranges = merged(ranges + [[h["first"], h["last"]] for h in hits[row]])
                        places = [m.span() for m in re.finditer(rb"[^ ]+", content.translate(WORD_BYTES))]
                        hits[row] = [
                            {"first": a, "last": b, "start": places[a][0], "stop": places[b][1]} for a, b in ranges
                        ]
                        names[row] = sorted({*names[row], *found_items} - {None})
                new = [pa.array(n_words, pa.int64()), pa.array(hits, batch.schema.types[-2]), pa.array(names, batch.schema.types[-1])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], names=batch.schema.names)

        found = found.mapInArrow(scan, found.schema)
    return found if keep_text else found.drop(text)


def hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def without_hits(text: Column, hits: Column) -> Column:
    """``text`` without the bytes of its hit ranges."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), hits["stop"])
    stops = F.concat(hits["start"], F.array(F.octet_length(text).cast("long")))
    parts = F.zip_with(
        starts, stops, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    )
    return F.when(F.size(hits) == 0, text).otherwise(F.array_join(parts, ""))


@keeps_columns()
def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", most_coverage: float = 0.8
) -> DataFrame:
    """The documents without benchmark passages.

    A document whose words are hit to more than ``most_coverage`` is dropped;
    every other one keeps all of its text outside the hit ranges.
    """
    found = find_benchmark_text(docs, benchmark, text)
    return (
        found.where(hit_words(F.col("_hits")) <= most_coverage * F.col("_n_words"))
        .withColumn(text, without_hits(F.col(text), F.col("_hits")))
        .select(docs.columns)
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document and how many words they hit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        hit_words(F.col("_hits")).alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hits") > 0).alias("contaminated"),
    )
