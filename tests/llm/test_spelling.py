"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from quarry.llm import spelling
from quarry.llm.spelling import count_words, document_spellings, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit(w, v)]
        best = min(near, default=(0, None))
        out[w] = (n, len(near), *((best[1], -best[0]) if near and -best[0] >= 2 * n else (None, None)))
    result = set()
    for w, (n, near, form, form_n) in out.items():
        root = w
        while out[root][2]:
            root = out[root][2]
        result.add((w, n, near, form, form_n, root))
    return result


def made_up_counts():
    """Random words over few letters, so that many are one edit apart."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(5, 9))) for _ in range(120)}
    for w in list(words):
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + "z" + w[i:], w[:i] + "q" + w[i + 1 :], w[::-1]}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "b" * 500, "b" * 501}
    return {w: rng.choice([1, 2, 3, 4, 8, 16, 100]) for w in words}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    counts = made_up_counts()
    monkeypatch.setattr(spelling, "BOX", 40)  # several boxes per length
    monkeypatch.setattr(spelling, "LEAF", 8)
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling_variants(df)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_words_of_texts(spark):
    texts = ["Colour COLOUR colour, Été-Été", "colour colours\ncolours colours", None, "", "colour été Abcd abcd abcd éTé", "x" * 3]
    rows = [(t, 1, "clash") for t in texts]
    df = spark.createDataFrame(rows, "text string, n int, word string")
    got = {tuple(r) for r in document_spellings(df).collect()}
    assert got == expected({"colour": 5, "colours": 3})
    assert document_spellings(df.limit(0)).collect() == []


def test_odd_words(spark):
    df = spark.createDataFrame([(w,) for w in [None, "", "abcde", "abcde", "abcde", "abcdf", None, None]], "word string")
    assert [tuple(r) for r in count_words(df).collect()] == [("abcde", 3)]
    counted = spark.createDataFrame([("abcde", 1), ("abcde", 1), (None, 5), ("abcdf", 4)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(counted).collect()} == expected({"abcde": 2, "abcdf": 4})


def test_equal_counts_take_the_first_word(spark):
    counts = Counter({"colts": 1, "bolts": 5, "jolts": 5, "volts": 5})
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(df).collect()} == expected(counts)
