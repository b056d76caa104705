"""Quality rules, secrets and benchmark passages against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dimforge.llm import decontaminate, quality_rules, secrets, url_filter

DOC = "doc_id long, text string, source string, _row string"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    return len(words), len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_measures_equal_plain_counts(table):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("a b c d e".split()) for _ in range(n)) for n in range(40)]
    texts += [None, "", " \n ", "a\n\na\n a\na", "x " * 5000]
    docs = table([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = docs.select("id", quality_rules.word_measures(F.col("text")).alias("m"), quality_rules.duplicate_lines(F.col("text")).alias("d"))
    rows = {r["id"]: r for r in found.collect()}
    assert {i: tuple(r["m"]) for i, r in rows.items()} == {i: measures(t) for i, t in enumerate(texts)}
    assert rows[43]["d"] == 2


def test_cascade_keeps_the_same_documents_in_any_order(table, prose):
    texts = [prose(1, 80), "buy now " * 60, prose(2, 60).upper(), None, "", prose(3, 10), prose(4, 70).replace(" ", "&&& ")]
    docs = table([(i, t, "s", "x") for i, t in enumerate(texts)] * 2, DOC)
    assert [r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()] == [0, 0]
    rules = quality_rules.standard_rules(F.col("text"))
    for order in (rules, rules[::-1]):
        assert docs.where(quality_rules.first_rejection(order).isNull()).count() == 2
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_secrets_are_placed_and_examples_told_apart(table):
    # All credentials here are made up for the test.
    vendor, copied = "ghp_" + "a1B2" * 6, "ghp_" + "example0" * 3
    texts = [
        (1, f"é Token: '{'ab12' * 3}' and {vendor}", "a", "x"),
        (2, f"see {copied}", "a", "x"), (3, f"see {copied}", "b", "x"), (4, f"see {copied}", None, "x"),
        (5, "password=short token:abc AKIA" + "Z9" * 8 + " " + "0f" * 12, "c", "x"), (6, None, "c", "x"), (7, "", "c", "x"),
    ]
    docs = table(texts, DOC.replace("_row", "note"))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["_spans"]] for r in secrets.find_secrets(docs, "text", "source", "doc_id").collect()}
    assert found[1] == [("assign", 2, 22), ("vendor", 28, 56)]
    assert found[2] == found[3] == found[4] == found[6] == found[7] == []
    assert found[5] == [("access", 25, 45), ("hex", 46, 70)]
    clean = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert clean[1] == "é [secret]' and [secret]" and clean[2] == f"see {copied}" and clean[6] is None
    assert secrets.mask_secrets(docs.limit(0)).count() == 0


def test_benchmark_windows_equal_plain_search(spark, table, monkeypatch):
    rnd = random.Random(1)
    text = lambda letters, n: " ".join(rnd.choice(letters.split()) for _ in range(n))
    docs = [(i, text("a b c dé E f", rnd.randint(0, 60))) for i in range(200)] + [(200, None), (201, "")]
    items = [(i, text("A b c dé e", n).replace(" ", ", ")) for i, n in enumerate([0, 4, 6, 9, 10, 12, 25, 25])] + [(None, "f f f"), (9, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, words in ((n, split(t)) for n, t in items):
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(name)
    want = {}
    for i, t in docs:
        words, hit, found = split(t), set(), set()
        for k in range(len(words)):
            for n in range(1, 11):
                if k + n <= len(words) and tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        want[i] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    a, b = table(docs, "doc_id int, text string", "docs"), table(items, "item_id int, text string", "items")
    for block in (200_000, 15):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        rows = decontaminate.find_benchmark_text(a, b).withColumn("n", decontaminate.hit_words(F.col("_hits"))).collect()
        assert {r["doc_id"]: (r["_n_words"], r["n"], r["_items"]) for r in rows} == want
    assert decontaminate.remove_benchmark_text(a.limit(0), b.limit(0)).count() == 0


def test_benchmark_text_is_cut_out(table, prose):
    item, before, after = prose(1, 20), prose(2, 30), prose(3, 30)
    docs = table([(1, f"{before} É {item}. {after}"), (2, item), (3, before)], "doc_id int, text string", "docs")
    items = table([(1, item)], "item_id int, text string", "items")
    left = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_text(docs, items).collect()}
    assert left == {1: f"{before} É . {after}", 3: before}


def test_words_are_learnt_from_addresses_with_a_rule_too(table):
    # All addresses here are made up for the test.
    hosts = ["zebra.net", "zebra-casino.net", "zebrapoker.com", "garden.org", "zebragarden.com"]
    pages = table([(i, f"http://{h}/{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in "ab")], "page_id int, url string")
    scores = lambda rules: {r["page_id"]: round(r["score"] or 0, 6) for r in url_filter.judge_urls(pages, rules=rules).collect()}
    assert scores(url_filter.RULES) == scores([])
    assert {r["verdict"] for r in url_filter.judge_urls(pages).where("host like '%.net'").collect()} == {"block"}
