"""Personal data against plain patterns, and identifiers found by their surroundings.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from dimforge.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    spans += [("ip", *m.span()) for m in re.finditer(IP, text) if max(map(int, m[0].split("."))) <= 255]
    spans += [("card", *m.span()) for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15]


def test_spans_equal_plain_patterns():
    rnd = random.Random(6)
    parts = ["@", "a.b", "@x.org", ".", "_d", "+1", "+", " ", "-", "12.0.255.1", "4111 1111 1111 1111", "0" * 13, "555-0123", "(", ") ", "é", "7", "%", "\n"]
    found = 0
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        assert personal_data.personal_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 2000
    assert personal_data.personal_spans("a" * 300 + "@b.cd") == [("email", 0, 305)]


def test_long_texts_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "@" * 10**6, "1a" * 10**6 + "@", "!" * 10**6 + "1"):
        assert personal_data.other_identifiers(text, personal_data.personal_spans(text)) == []


def test_identifiers_are_found_by_their_surroundings(spark, table, tmp_path, prose):
    texts = [f"{prose(i, 9)} contact of member: user{i}@example.org, {prose(i + 50, 5)}" for i in range(30)]
    texts += [f"{prose(200, 3)} of member: AB-{i}7351 {prose(i + 90, 4)}" for i in (3, 4)]
    texts += ["passport ref AB-37351 here"] + [f"passport ref ZX{i}99{i}1 here" for i in range(10)]
    texts += [f"built in year{i}: 20{i}55 {prose(i, 5)}" for i in range(10, 20)] + [None, "", "no data"]
    docs = table([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, `row` string, Personal string", "documents")
    found = personal_data.find_personal_data(docs, "text")
    assert found.columns == ["doc_id", "row", "personal"]
    spans = {r["doc_id"]: [tuple(s) for s in r["personal"]] for r in found.collect()}
    assert len(spans) == len(texts)
    for i, t in enumerate(texts):
        unseen = [m.span() for m in re.finditer(r"AB-\w+", t or "")] if 30 <= i < 33 else []
        assert spans[i] == plain_spans(t or "") + [("id", *s) for s in unseen], t
    report = {r["doc_id"]: r for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        base = ",".join(":".join(map(str, s)) for s in plain_spans(t or ""))
        assert report[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and report[i]["spans"].startswith(base)
        assert (report[i]["n_email"], report[i]["n_ip"], report[i]["n_card"], report[i]["n_phone"]) == (int(i < 30), 0, 0, 0)
    assert personal_data.find_personal_data(docs.limit(0), "text").count() == 0
