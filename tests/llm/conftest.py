"""Rows for the corpus operators, stored as files so their order is fixed."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def table(spark, tmp_path):
    """Write rows as a Parquet table and read it back."""

    def make(rows, schema, name="rows"):
        path = f"{tmp_path}/{name}.parquet"
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)

    return make


@pytest.fixture
def prose():
    """Made-up sentences: a function from a seed and a length to a text."""

    def write(seed: int, words: int) -> str:
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(words))

    return write
