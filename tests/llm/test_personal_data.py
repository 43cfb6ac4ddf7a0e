"""Personal data against plain regular expressions, and disguises.  All
addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from quarry.llm.personal_data import document_personal_data, find_personal_data, with_personal_data

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_plain_findings_equal_plain_expressions(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "x@y", "@", "@@a@b.c.", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112"]
    pieces += ["+1 (555) 010-9999", "+12", "+1 ", "é😀", " ", "-", ".", "7", "00042", "word", "\n", "9" * 30]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(400)] + [None, "", "a" * 50_000 + "@", "1" * 50_000]
    rows = [(i % 390, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_personal_data(spark, str(tmp_path)).collect()
    want = []
    for i, t in rows:
        spans = base_spans(t) if len(t or "") < 40_000 else []
        counts = [sum(s.startswith(kind) for s in spans) for kind, _ in PATTERNS]
        want.append((i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)


def hidden(text):
    return [(text[a:b], k) for a, b, k, disguised in find_personal_data(text) if disguised]


def test_disguises_are_mapped_back_to_the_source():
    assert hidden("é write to jo.doe [at] mail (dot) example.org now") == [("jo.doe [at] mail (dot) example.org", 0)]
    assert hidden("😀 jo at mail dot example dot org, or") == [("jo at mail dot example dot org", 0)]
    assert hidden("from jое@exаmple.org!") == [("jое@exаmple.org", 0)]  # Cyrillic о, е and а
    card = "four one one one one one one one one one one one one one one one"
    assert hidden(f"card {card}.") == [(card, 2)]
    assert hidden("ring plus one five five five zero one zero nine nine nine nine ok") == [
        ("plus one five five five zero one zero nine nine nine nine", 3)
    ]
    assert hidden("host １９２.168.٠.1 up") == [("１９２.168.٠.1", 1)]


def test_each_disguise_is_found_alone():
    for text, kind in [
        ("jo@example[dot]org", 0),
        ("jo@example dot org", 0),
        ("jo[at]example.org", 0),
        ("jo at example dot org", 0),
        ("10[dot]0[dot]0[dot]1", 1),
    ]:
        assert hidden(f"so {text}, or") == [(text, kind)]


def test_ordinary_words_are_left_alone():
    for text in ["look at the dot on the map", "one two three four", "at dot", "meet at noon. а б в", "a@b.com and a dot here"]:
        assert hidden(text) == []


def test_extra_columns_and_empty_tables(spark):
    df = spark.createDataFrame([("a@b.cd", 1), (None, 2)], "text string, personal_data int")
    assert [len(r.personal_data) for r in with_personal_data(df).collect()] == [1, 0]
    assert with_personal_data(df.limit(0)).collect() == []
