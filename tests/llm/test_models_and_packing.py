"""Packing, page texts, line quality and address verdicts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import html_text, line_quality, packing, url_filter


def test_pieces_hold_all_tokens_once(table, prose):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(i, 30 * i) for i in range(40)] + [None, "", "Élan d'été, naïve! <|endoftext|> 12 ΑΣ.", prose(1, 3000)]
    docs = table([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = packing.pack(docs, "text", path, with_ids=True).orderBy("sequence_id", "offset").collect()
    encode = Tokenizer.from_file(path)
    got, filled = {}, {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
        got.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
    want = {i: encode.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in got.items()} == want
    assert max(filled.values()) <= packing.SEQUENCE
    assert packing.pack(docs.limit(0), "text", path).count() == 0


def test_patterns_use_every_piece_and_waste_little():
    rnd = random.Random(1)
    histogram = {s: rnd.randint(1, 400) for s in range(3, 129)}
    patterns, used = packing.plan_patterns(histogram, 128), {}
    for p in patterns:
        assert sum(s * n for s, n in p.counts.items()) <= 128
        for size, n in p.counts.items():
            used[size] = used.get(size, 0) + n * p.copies
    assert used == histogram
    least = sum(s * n for s, n in histogram.items()) / 128
    alone = sum(n for s, n in histogram.items() if s > 64)
    assert sum(p.copies for p in patterns) <= 1.01 * max(least, alone) + 3


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<script>x", ""), ("<article><p>Tiny</article>", "Tiny"),
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br><p class=ad>buy<p>end</article><footer>f</footer>", "A & B\n\none two\n\nend"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


SENTENCE = "A long sentence of the story, with more than a few words in it, so that it counts as text. "


@pytest.mark.parametrize("element", ["div", "section", "article", "td"])
def test_short_lines_of_a_region_stay_and_others_go(element):
    """A page with and without an element that names its content."""
    story = ["Title", SENTENCE * 3, "One", "Two", "Three", SENTENCE * 2, "A", "B", "C", "D", "E"]
    inner = f"<h1>{story[0]}</h1><p>{story[1]}<ul><li>One<li>Two<li>Three</ul><p>{story[5]}<ol>" + "".join(f"<li>{x}" for x in story[6:]) + "</ol>"
    page = (
        f"<body><div><a href=/>Home</a> <a href=/a>About</a></div><{element}>{inner}</{element}>"
        f"<article class='comment'><p>{SENTENCE}</article><div class=comments><p>{SENTENCE * 9}</div><div>All rights</div></body>"
    )
    assert html_text.main_text(page) == "\n\n".join(" ".join(x.split()) for x in story)


def test_deeply_nested_and_broken_pages():
    assert html_text.main_text("<div>a" * 50_000).count("a") >= 1
    assert html_text.main_text("</div></p><td>x</table></td><p>y") == "x\n\ny"


def test_page_report_reads_odd_rows(spark, table, tmp_path):
    pages = table([(1, "u", "<p>é &amp; ü"), (2, None, None), (3, "u", "")], "page_id int, url string, html string", "pages")
    rows = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.page_texts(spark, str(tmp_path)).collect()}
    assert rows == {1: ("é & ü", 5), 2: ("", 0), 3: ("", 0)}
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert html_text.page_texts(spark, f"{tmp_path}/none").count() == 0


def test_line_quality_tells_junk_from_prose(table, prose):
    good = [prose(i, 60) + ".\n" + prose(i + 500, 40) for i in range(60)]
    bad = ["%%% ".join(prose(i, 60).split()) + "\n" + "same words " * 20 for i in range(1000, 1060)]
    field = line_quality.fit([t.encode() for t in good[:40] + bad[:40]], np.array([1] * 40 + [0] * 40))
    docs = table([(i, t) for i, t in enumerate([*good[40:], *bad[40:], None, "", "x" * 100_000])], "id int, text string")
    scores = {r[0]: r[1] for r in docs.select("id", line_quality.quality_score(F.col("text"), field)).collect()}
    assert all((scores[i] >= line_quality.ACCEPTED) == (i < 20) for i in range(40))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 43
    assert line_quality.fit([b"a"], np.array([1])).scores([b"a", b""]).tolist() == [0.5, 0.5]


def test_address_rules_and_joined_names(table):
    urls = [None, "no scheme", "HTTP://www.FreeBets.example.ORG/a?b", "http://x.net/", "https://a.example.net/en/1", "http://x.net", "http://b.org/fr/"]
    urls += [f"http://garden{chr(97 + i)}.example.com/en/{i}" for i in range(26)]
    pages = table([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert rows[0] == rows[1] == ("", "", None, "allow")
    assert rows[2] == ("www.freebets.example.org", "/a", None, "block")
    assert rows[3][2:] == ("net/", "block") and rows[4][2:] == ("example.net/en/", "allow")
    assert rows[5][2] is None and rows[6][2:] == ("org/fr/", "allow")
    assert {rows[i][3] for i in range(7, 33)} == {"allow"}
    assert url_filter.split_name("freebets", {"free": 5, "bets": 5}, 100) == ["free", "bets"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
