"""Near duplicates, repeated passages and repeated strings against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from dimforge.llm import near_duplicates, repeated_bytes


@pytest.mark.parametrize(("bucket", "block"), [(64, 1000), (2, 5)])
def test_groups_and_links_equal_all_pairs(table, prose, monkeypatch, bucket, block):
    """Also with buckets and blocks so small that groups are split and dealt."""
    monkeypatch.setattr(near_duplicates, "BUCKET", bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd, texts = random.Random(2), [None, "", "...", "two words", "two words"]
    for seed in range(12):
        words = prose(seed, 120).split()
        for _ in range(seed % 5 + 1):
            copy = words.copy()
            for _ in range(rnd.randint(0, 2)):
                copy[rnd.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").replace(".", " ").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    want = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    docs = table([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, _set string")
    found = {r["doc_id"]: r["_links"] or 0 for r in near_duplicates.near_duplicates(docs, recall=0.9999).collect()}
    assert found == dict(enumerate(want))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {0, 1, 2, 3} <= {r["doc_id"] for r in kept.collect()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def links_of_all_pairs(texts: list[str]) -> dict[int, int]:
    """Links of every text, by comparing each pair that shares a shingle."""
    sets, holders, common = [], defaultdict(list), Counter()
    for n, text in enumerate(texts):
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
        for shingle in sets[-1]:
            common.update((other, n) for other in holders[shingle])
            holders[shingle].append(n)
    links = dict.fromkeys(range(len(texts)), 0)
    for (a, b), shared in common.items():
        if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
            links[a] += 1
            links[b] += 1
    return links


@pytest.mark.parametrize("block_bytes", [2**23, 20_000])
def test_links_of_long_texts_equal_all_pairs(table, prose, monkeypatch, block_bytes):
    """Texts around and well over the sample size, many of them close to the threshold."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rnd, texts = random.Random(5), []
    for seed in range(16):
        words = prose(seed, near_duplicates.SAMPLE * (1 + seed % 3) + rnd.randint(-60, 60)).split()
        for copy in range(4):
            own = words[: len(words) - rnd.randint(0, 80)]
            # Every changed word touches five shingles; 2.2% of words changed bring a pair to about 0.8.
            for at in rnd.sample(range(len(own)), int(len(own) * rnd.uniform(0.018, 0.026)) if copy else 0):
                own[at] = f"changed{copy}"
            texts.append(" ".join(own))
    docs = table(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["_links"] for r in near_duplicates.near_duplicates(docs, recall=0.9999).collect()}
    assert found == links_of_all_pairs(texts)


def test_links_in_a_bucket_of_over_a_thousand_texts(table, prose):
    """Texts that share a long template, in pairs that are alike beyond it."""
    template, texts = prose(1, 60), []
    for seed in range(560):
        own = prose(10 + seed, 25).split()
        texts += [f"{template} {' '.join(own)}", f"{template} {' '.join(own[:-2])} changed"]
    docs = table(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["_links"] for r in near_duplicates.near_duplicates(docs, recall=0.9999).collect()}
    assert found == links_of_all_pairs(texts)


def test_repeated_strings_equal_plain_count(table, monkeypatch):
    rnd = random.Random(3)
    parts = ["".join(rnd.choice("ab") for _ in range(60)) for _ in range(6)]
    texts = ["".join(rnd.choice(parts)[rnd.randint(0, 30) : rnd.randint(30, 60)] for _ in range(rnd.randint(0, 12))) for _ in range(60)]
    texts += ["ab" * 60, "é" * 40, None, "", "z" * 19, "unique string of text"]
    data, seen = [(t or "").encode() for t in texts], Counter()
    for d in data:
        seen.update(d[i : i + 20] for i in range(len(d) - 19))
    want = {}
    for n, d in enumerate(data):
        gone = {i + k for i in range(len(d) - 19) if seen[d[i : i + 20]] > 1 for k in range(20)}
        want[n] = bytes(b for i, b in enumerate(d) if i not in gone)
    docs = table(list(enumerate(texts)), "doc_id int, text string")
    for together in (20_000, 2):
        monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
        rows = repeated_bytes.remove_repeats(docs, threshold=20).collect()
        assert {r["doc_id"]: bytes(r["_kept"]) for r in rows} == want
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
