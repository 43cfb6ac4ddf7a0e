"""Benchmark search against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from quarry.llm.decontaminate import benchmark_hits, contaminated, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=13):
    w, hit, names = plain_words(text), set(), set()
    for name, item in items:
        v = plain_words(item)
        n = min(size, len(v))
        for i in range(len(v) - n + 1 if v else 0):
            for j in range(len(w) - n + 1):
                if w[j : j + n] == v[i : i + n]:
                    hit.update(range(j, j + n))
                    names.update([] if name is None else [str(name)])
    return len(w), len(hit), sorted(names)


def made_up_tables():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "é", "To9", "x-y", "ß!", "and"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 30) if i % 3 else 20)) for i in range(12)] + [(90, "  "), (91, None), (92, ""), (None, "the of")]
    items += [(93, items[0][1]), (94, "UNIQUE"), (95, "the the the the the the the the the the the the the the the")]
    docs = []
    for i in range(60):
        parts = [text(rng.randint(0, 40)), items[rng.randrange(12)][1] if i % 2 else "", text(rng.randint(0, 40))]
        docs.append((i % 50, rng.choice([" ", "\n", ", "]).join(parts)))
    docs += [(70, None), (71, ""), (72, "unique"), (73, "the " * 3000), (None, items[3][1].upper())]
    return docs, items


def test_hits_equal_a_plain_search_whatever_the_block_size(spark):
    docs, items = made_up_tables()
    df = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, hits string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = sorted([(i, *expected(t, items)) for i, t in docs], key=str)
    for limit in (1 << 20, 120):
        found = benchmark_hits(df, tests, block_chars=limit)
        got = found.select("doc_id", "n_words", hit_words(), "items").collect()
        assert sorted([tuple(r) for r in got], key=str) == want


def test_contamination_rule_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " + "z " * 38), (2, "a b " + "z " * 39), (3, "z")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    got = benchmark_hits(docs, tests).select("doc_id", contaminated().alias("c")).collect()
    assert {r.doc_id: r.c for r in got} == {1: True, 2: False, 3: False}
    empty = benchmark_hits(docs, tests.limit(0)).select("doc_id", F.coalesce(contaminated(), F.lit(False)).alias("c"))
    assert {r.doc_id: r.c for r in empty.collect()} == {1: False, 2: False, 3: False}
    assert benchmark_hits(docs.limit(0), tests).collect() == []
