"""Periodic runs against a search of every stretch."""

from __future__ import annotations

import random

from dimforge.llm import periodic_runs


def plain_runs(words):
    """All runs by definition, with the words that they leave."""
    runs, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    found = sorted((s, length, q) for (s, length), q in runs.items())
    gone = {i for s, length, q in found for i in range(s + q, s + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(rnd):
    """Periodic stretches, some with a changed word, between other words."""
    for n in range(150):
        words = []
        for _ in range(rnd.randint(0, 4)):
            period = [rnd.choice("abcdefghijklmnop"[: rnd.choice((1, 2, 3, 16))]) for _ in range(rnd.randint(1, 60))]
            stretch = (period * 7)[: int(len(period) * rnd.uniform(1, 6.5))]
            if stretch and rnd.random() < 0.3:
                stretch[rnd.randrange(len(stretch))] = "changed"
            words += stretch + [rnd.choice("abc") for _ in range(rnd.randint(0, 6))]
        yield rnd.choice((" ", "\n", "  \t")).join(words)


def test_runs_equal_a_search_of_all_stretches(table, monkeypatch):
    texts = [*made_up_texts(random.Random(3)), None, "", " \n", "a", "a a a a a", "a a a a a a", "a a " * 6, "x " * 2000, "é ü " * 3]
    docs = table([(i, t, "kept", "replaced") for i, t in enumerate(texts)], "doc_id int, text string, `row` string, Runs string")
    want = {i: plain_runs([w.decode() for w in (t or "").encode().split()]) for i, t in enumerate(texts)}
    for together in (1_000_000, 50):
        monkeypatch.setattr(periodic_runs, "TOGETHER", together)
        found = periodic_runs.find_periodic_runs(docs, "text")
        assert found.columns == ["doc_id", "row", "runs", "collapsed"]
        got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.where("`row` = 'kept'").collect()}
        assert got == want
    assert periodic_runs.find_periodic_runs(docs.limit(0), "text").count() == 0
