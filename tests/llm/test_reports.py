"""Columns of the corpus reports against plain Python, and columns that pass through."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import pytest

from dimforge.llm import decontaminate, packing, quality_rules, repeated_bytes, secrets, url_filter


@pytest.fixture
def corpus(table, prose, tmp_path):
    """Made-up documents, some with made-up credentials and benchmark text, and two items."""
    rnd, items = random.Random(4), [("b", prose(1, 12)), ("a", prose(2, 14)), ("c", prose(3, 11))]
    odd = ["é API_KEY = 'Zz9+/=xyz' end", "token:short, secret=longer.value", "AKIA" + "Q7" * 9, "0123abcd" * 4, "$ # | x\nx\nx\n \n", "ü" * 30]
    texts = {}
    for i in range(40):
        parts = [prose(10 + rnd.randrange(12), rnd.randint(1, 90)), *rnd.sample(odd, rnd.randint(0, 3)), *(t for _, t in rnd.sample(items, i % 3))]
        rnd.shuffle(parts)
        texts[i] = rnd.choice(" \n").join(parts)
    texts |= {40: None, 41: "", 42: " \n\t", 43: texts[1]}
    table([(i, t, f"s{i % 5}") for i, t in texts.items()], "doc_id long, text string, source string", "documents")
    table(items, "item_id string, text string", "benchmark")
    return str(tmp_path), {i: t or "" for i, t in texts.items()}, items


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def test_quality_report(spark, corpus):
    folder, texts, _ = corpus
    rows = {r["doc_id"]: r for r in quality_rules.quality_report(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(rows[i])[1:7] == want
        assert not (failed and rows[i]["kept"])


def test_secret_report(spark, corpus):
    folder, texts, _ = corpus
    patterns = [
        ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    for r in secrets.secret_report(spark, folder).collect():
        found = [(m.start(), n, kind, m.end()) for n, (kind, p, fits) in enumerate(patterns) for m in re.finditer(p, texts[r["doc_id"]]) if fits(m)]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(f[1] == n for f in found) for n in range(3)]
        assert r["base_sha256"] == digest(base) and set(base.split(",")) <= set(r["spans"].split(","))


def test_contamination_report(spark, corpus):
    folder, texts, items = corpus
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    windows = {tuple(split(t)[k : k + 10]): name for name, t in items for k in range(len(split(t)) - 9)}
    for r in decontaminate.contamination_report(spark, folder).collect():
        words = split(texts[r["doc_id"]])
        at = {k: windows[tuple(words[k : k + 10])] for k in range(len(words)) if tuple(words[k : k + 10]) in windows}
        names, hit = sorted(set(at.values())), {k + n for k in at for n in range(10)}
        want = (len(words), len(hit), len(names), digest(",".join(names)), bool(hit))
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == want


def test_repeat_removal(spark, corpus):
    folder, texts, _ = corpus
    data, seen = {i: t.encode() for i, t in texts.items()}, {}
    for d in data.values():
        for k in range(len(d) - 399):
            seen[d[k : k + 400]] = seen.get(d[k : k + 400], 0) + 1
    for r in repeated_bytes.repeat_removal(spark, folder).collect():
        d = data[r["doc_id"]]
        gone = {k + n for k in range(len(d) - 399) if seen[d[k : k + 400]] > 1 for n in range(400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        want = (len(d), len(gone), sum(k - 1 not in gone for k in gone), digest(kept))
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == want


def test_columns_named_like_internal_ones_pass_through(table, prose):
    names = ["_row", "_part", "_hits", "_spans", "_rule", "start", "host"]
    docs = table([(1, prose(1, 30), *names), (2, None, *names)], "doc_id int, text string, " + ", ".join(f"{n} string" for n in names))
    items = table([("a", prose(2, 12))], "item_id string, text string", "items")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result, replaced in (
        (packing.pack(docs, "text", tokenizer), {"start"}),
        (secrets.find_secrets(docs, "text", "_row", "doc_id"), {"_spans"}),
        (secrets.mask_secrets(docs, owner="_row"), set()),
        (decontaminate.find_benchmark_text(docs, items), {"_hits"}),
        (decontaminate.remove_benchmark_text(docs, items), set()),
        (repeated_bytes.remove_repeats(docs), {"_spans"}),
        (url_filter.judge_urls(docs, url="text"), {"host"}),
    ):
        rows = result.collect()
        assert len(rows) == 2 and len(set(result.columns)) == len(result.columns)
        assert all(r[n] == n for r in rows for n in names if n not in replaced)
        assert not any(r[n] == n for r in rows for n in replaced)
