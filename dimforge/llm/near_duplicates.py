"""Near-duplicate documents by a chosen-path join on word shingles.

Two texts are linked if the Jaccard similarity of their five-word shingles is
at least 0.8. Each run samples a few shingles of every text; texts that
sampled the same one share a bucket. Buckets too large to compare are split
again by further shared samples, and runs repeat until a pair at the threshold
meets with the target recall. Texts in a bucket are compared; what may be
linked forms groups, and every pair inside a group is then compared once on all
its shingles, which decides and counts the links.

Texts with the same shingles are one text to all of this, so copies cost
nothing. In buckets, texts of more than ``SAMPLE`` shingles are compared on a
fixed random half to whole ``SAMPLE`` of them. That only rules out pairs which are
clearly different (see ``DOUBT``); it never decides a link.

Defined results: null and empty texts, and those without words, link to
nothing; a text of fewer than five words is one shingle; repeated rows are
documents of their own that link to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import WordHashes, mix, normalised_words, read_table, shingle_hashes, stored, stored_alone
from dimforge.operators.components import connected

SHINGLE = 5
SIMILARITY = 0.8
SAMPLE = 1024
#: How far below the threshold a sampled similarity may lie before the pair is
#: ruled out: five standard errors of the smallest sample.
DOUBT = 0.085
DEPTH = 3
#: Texts that a bucket may hold before it is split again.
BUCKET = 64
#: Texts that one task compares with one another.
BLOCK = 1000
#: Bytes of shingles, four each, of the texts of a block.
BLOCK_BYTES = 2**23


def runs_for(recall: float, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs until a pair at the threshold shares a deepest bucket with ``recall``.

    Such a pair shares on average ``2 / (1 + similarity)`` samples a level.
    """
    apart = 0.0
    for _ in range(depth):
        apart = math.exp(-2 / (1 + similarity) * (1 - apart))
    return math.ceil(math.log(1 - recall) / math.log(apart))


def chosen_paths(shingles: np.ndarray, runs: int, similarity: float = SIMILARITY) -> list[list[tuple[int, int]]]:
    """Buckets of a set at every depth, each with the bucket it splits."""
    most = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(shingles)))))
    nodes, levels = mix(np.arange(1, runs + 1, dtype=np.uint64)), []
    for _ in range(DEPTH):
        picks = []
        # Very long texts are drawn from part by part, to bound the memory.
        for start in range(0, len(shingles), 50_000):
            draws = (shingles[None, start : start + 50_000] ^ nodes[:, None]) * (mix(nodes)[:, None] | np.uint64(1))
            picks.append(np.nonzero((draws ^ (draws >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) <= most))
            picks[-1][1][:] += start
        parent, chosen = (np.concatenate(p) for p in zip(*picks, strict=True))
        children = mix(nodes[parent] * np.uint64(3) + shingles[chosen])
        levels.append(list(zip(nodes[parent].view(np.int64).tolist(), children.view(np.int64).tolist(), strict=True)))
        nodes = children
    return levels


def sketch_texts(docs: DataFrame, key: str, text: str, recall: float) -> DataFrame:
    """Shingle-set id, shingles and buckets of every document.

    ``sample`` holds the smallest shingles and ``rest`` those after them.
    """
    runs = runs_for(recall)
    links = "array<struct<parent:bigint,path:bigint>>"
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = dict(numbered.dtypes)["_key"]
    levels = ", ".join(f"level{i} {links}" for i in range(DEPTH))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        pairs = pa.list_(pa.struct([("parent", pa.int64()), ("path", pa.int64())]))
        for batch in batches:
            sets, samples, rests, rates, paths = [], [], [], [], [[] for _ in range(DEPTH)]
            for content in batch.column(2).cast(pa.binary()):
                shingles = np.unique(shingle_hashes(hashes.of(normalised_words(content.as_py())), SHINGLE))
                if not len(shingles):
                    for column in (sets, samples, rests, rates, *paths):
                        column.append(None)
                    continue
                total = mix(shingles).sum() + np.uint64(len(shingles))
                sets.append(int(mix(np.array([total], np.uint64)).view(np.int64)[0]))
                rate = max(0, math.ceil(math.log2(len(shingles) / SAMPLE)))
                short = np.unique((shingles >> np.uint64(32)).astype(np.uint32))
                kept = np.searchsorted(short, 2 ** (32 - rate)) if rate else len(short)
                samples.append(short[:kept].tobytes())
                rests.append(short[kept:].tobytes())
                rates.append(rate)
                for column, level in zip(paths, chosen_paths(shingles, runs), strict=True):
                    column.append([{"parent": a, "path": b} for a, b in level])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.int64()), pa.array(samples, pa.binary()),
                 pa.array(rests, pa.binary()), pa.array(rates, pa.int32()), *(pa.array(p, pairs) for p in paths)],
                names=["_row", "_key", "_set", "sample", "rest", "rate", *(f"level{i}" for i in range(DEPTH))],
            )

    return numbered.mapInArrow(sketch, f"_row long, _key {kind}, _set long, sample binary, rest binary, rate int, {levels}")


def buckets(sketches: DataFrame) -> DataFrame:
    """Sets by the bucket in which they are compared, with the bucket's size.

    Buckets that hold the same sets are compared once.
    """
    found = None
    large = None
    for depth in range(DEPTH):
        rows = sketches.select("_set", F.explode(f"level{depth}").alias("b")).select("_set", "b.parent", "b.path").distinct()
        if large is not None:
            rows = rows.join(large.select(F.col("path").alias("parent")), "parent", "left_semi")
        rows = stored(rows.select("_set", "path"), "paths")
        sizes = rows.groupBy("path").agg(
            F.count("*").alias("size"), F.min("_set").alias("least"), F.sum(F.xxhash64("_set") % 2**40).alias("members")
        ).where("size > 1")
        done = sizes if depth == DEPTH - 1 else sizes.where(F.col("size") <= BUCKET)
        large = sizes.where(F.col("size") > BUCKET)
        once = done.groupBy("size", "least", "members").agg(F.min("path").alias("path")).select("path", "size")
        part = rows.join(once, "path")
        found = part if found is None else found.union(part)
    return found


def linked(samples: list[bytes], rates: list[int]) -> np.ndarray:
    """Which of the given sets are similar enough, as a square of booleans.

    A rate above zero marks a sample; pairs with one are given the benefit of
    the doubt.
    """
    sets = [np.frombuffer(s, np.uint32) for s in samples]
    n, rate = len(sets), np.array(rates)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], (np.cumsum(count > 1) - 1)[token[shared]]
    common = np.zeros((n, n), np.float32)
    width = 4096
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        part = slice(*np.searchsorted(token, [start, start + width]))
        present = np.zeros((n, min(width, int(token[-1]) + 1 - start)), np.float32)
        present[owner[part], token[part] - start] = 1
        common += present @ present.T
    # Sizes at the sparser of the two sampling rates.
    both = np.maximum(rate[:, None], rate[None, :])
    sizes = np.zeros((n, n))
    for r in set(rate.tolist()):
        at = np.array([np.searchsorted(s, 2 ** (32 - r)) if r else len(s) for s in sets])
        sizes = np.where(both == r, at[:, None] + at[None, :], sizes)
    np.fill_diagonal(common, np.diag(sizes) / 2)
    return common >= (SIMILARITY - DOUBT * (both > 0)) * (sizes - common) - 1e-6


def forest(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that join each connected part, each to the part's first member."""
    n, edges, open_ = len(similar), [], np.ones(len(similar), bool)
    for root in range(n):
        if not open_[root]:
            continue
        open_[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(similar[front].any(axis=0) & open_)
            open_[front] = False
            edges += [(int(i), root) for i in front]
    return edges


def bucket_links(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that connect what may be similar within buckets, as ``u`` and ``v``.

    Buckets that stay large are dealt into blocks, and every two blocks are
    compared, so each pair of a bucket meets.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("path", "_set"), blocks).cast("int")
    first = sketches.where("_set is not null").groupBy("_set").agg(F.min("_row").alias("_row"))
    rows = (
        members.join(first, "_set")
        .join(sketches.select("_row", "sample", "rate"), "_row")
        .select("path", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"), "_set", "sample", "rate")
        .groupBy("path", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list(F.struct("_set", "sample", "rate")).alias("members"))
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = [], []
            for group in batch.column(0):
                sets, samples, rates = zip(*(m.values() for m in group.as_py()), strict=True)
                for a, b in forest(linked(samples, rates)):
                    u.append(sets[a])
                    v.append(sets[b])
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return rows.mapInArrow(compare, "u long, v long")


def compare_groups(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of every group, compared on all their shingles.

    Returns rows of a set, the documents ``n`` that it is linked to, itself
    included, and ``link``, a set that it is connected to. Groups larger than a
    block are compared block by block, each pair once, so a set can have
    several rows.
    """
    texts = sketches.where("_set is not null").groupBy("_set").agg(
        F.min("_row").alias("_row"), F.count("*").alias("copies"), F.first(F.octet_length("sample") + F.octet_length("rest")).alias("size")
    )
    members = groups.withColumnRenamed("node", "_set").join(texts, "_set")
    needed = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)
    blocks = members.groupBy("root").agg(F.ceil(needed).cast("int").alias("blocks"))
    rows = (
        members.join(blocks, "root")
        .join(sketches.select("_row", F.concat("sample", "rest").alias("shingles")), "_row")
        .withColumn("own", F.pmod(F.xxhash64("_set"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list(F.struct("_set", "own", "copies", "shingles")).alias("members"))
        .select("a", "b", "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, numbers, links = [], [], []
            for a, b, group in zip(*batch.columns, strict=True):
                sets, own, copies, shingles = zip(*(m.values() for m in group.as_py()), strict=True)
                similar = linked(shingles, [0] * len(sets))
                if a != b:
                    own = np.array(own)
                    similar &= own[:, None] != own[None, :]
                first = {i: root for i, root in forest(similar)}
                found += sets
                numbers += (similar @ np.array(copies)).tolist()
                links += [sets[first.get(i, i)] for i in range(len(sets))]
            columns = [pa.array(c, pa.int64()) for c in (found, numbers, links)]
            yield pa.RecordBatch.from_arrays(columns, names=["_set", "n", "link"])

    return rows.mapInArrow(compare, "_set long, n long, link long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = 0.995) -> DataFrame:
    """One row per document: ``_row``, key, ``_group``, links and place in the group.

    ``_group`` is null for a text without words.
    """
    sketches = stored(sketch_texts(docs, key, text, recall), "sketches")
    candidates = stored(connected(bucket_links(buckets(sketches), sketches)), "candidate-groups")
    compared = stored(compare_groups(candidates, sketches), "compared")
    links = compared.groupBy("_set").agg((F.sum("n") - 1).alias("_links"))
    groups = connected(compared.select(F.col("_set").alias("u"), F.col("link").alias("v")))
    copies = sketches.where("_set is not null").groupBy("_set").agg((F.count("*") - 1).alias("_copies"))
    sets = (
        copies.join(groups.withColumnRenamed("node", "_set"), "_set", "left")
        .join(links, "_set", "left")
        .select("_set", F.coalesce("root", "_set").alias("_group"), F.coalesce("_links", "_copies").alias("_links"))
    )
    return sketches.select("_row", F.col("_key").alias(key), "_set").join(stored(sets, "sets"), "_set", "left").drop("_set")


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without all but the first of every near-duplicate group.

    The numbered rows are written once, as another read could number them
    otherwise.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")), "numbered-documents")
    texts = numbered.select(F.col("_row").alias("row"), F.col("_doc")[text].alias("text"))
    linked_rows = lambda: near_duplicates(texts, "row", "text").where("_links > 0").select(F.col("row").alias("_row"), "_group")
    found = stored_alone(docs.sparkSession, linked_rows, "duplicates")
    first = found.groupBy("_group").agg(F.min("_row").alias("first"))
    extra = found.join(first, "_group").where("_row != first").select("_row")
    return numbered.join(extra, "_row", "left_anti").select("_doc.*")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document.

    A class is named by the smallest id in it; ``n_links`` counts the other
    documents that this one is similar to.
    """
    found = near_duplicates(read_table(spark, folder, "documents"))
    names = found.where("_links > 0").groupBy("_group").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "_group", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("_links", F.lit(0)).alias("n_links")
    )
