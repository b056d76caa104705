"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import new_scratch_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


#: Folders that ``stored`` has written in this process and not yet removed.
WRITTEN: list[str] = []

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs no recomputation and row numbers taken before the write
    stay fixed. The shuffle files behind the write are of no more use after it
    and are removed at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    WRITTEN.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``make`` returns, then remove all it had stored on the way."""
    before = len(WRITTEN)
    result = stored(make(), purpose)
    for path in WRITTEN[before:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del WRITTEN[before:-1]
    return result


def keeps_columns(*added: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Keep an operator's own columns apart from those of the table it is given.

    The operator may use any name that starts with an underscore and those it
    adds. Columns of the table with such names are renamed while it runs and
    named back afterwards; one that bears the name of an ``added`` column gives
    way to it. Arguments may name these columns too.
    """

    def decorate(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operate)
        def run(docs: DataFrame, *args: object, **kwargs: object) -> DataFrame:
            clashing = [c for c in docs.columns if c.startswith("_") or c.lower() in added]
            if not clashing:
                return operate(docs, *args, **kwargs)
            aside = {c: f"set_aside_{i}" for i, c in enumerate(clashing)}
            renamed = lambda value: aside.get(value, value) if isinstance(value, str) else value
            result = operate(
                docs.withColumnsRenamed(aside), *map(renamed, args), **{k: renamed(v) for k, v in kwargs.items()}
            )
            replaced = [new for old, new in aside.items() if old.lower() in added]
            return result.drop(*replaced).withColumnsRenamed({new: old for old, new in aside.items() if new not in replaced})

        return run

    return decorate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use the result in ``body``."""
    return F.transform(F.array(value), body)[0]


# Normalised words: A-Z lower-cased; every other ASCII character that is not
# a letter or digit separates words; non-ASCII characters belong to words.
# One byte maps to one byte, so offsets in the result are offsets in the text.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def normalised_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, compared without ASCII case and punctuation."""
    return text.translate(WORD_BYTES).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered up to a number of entries."""

    def __init__(self, keep: int = 300_000):
        super().__init__()
        self.keep = keep

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        value = xxh3_64_intdigest(word)
        if len(self) < self.keep:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in text order.

    A text of fewer words, but not none, is one shingle.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + word_hashes[i : n - size + 1 + i]
        out ^= out >> np.uint64(29)
    return mix(out)


def smallest_in_windows(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the smallest hash in every window, the first of equals.

    Also returns the values compared: the hashes' high bits, then the position.
    """
    mask = np.uint64(2**31 - 1)
    marked = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(hashes) // window) * window, ~np.uint64(0))
    padded[: len(hashes)] = marked
    rows = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - window + 1
    return (np.minimum(behind[:count], ahead[window - 1 : window - 1 + count]) & mask).astype(np.int64), marked
