"""The misspelt-word search against a comparison with every word."""

import random

from quarry.operators.word_search import words_within
from quarry.plans.music import _catalog, misspelt_catalog_search


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_words_equal_a_comparison_with_every_word(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcé漢") for _ in range(rng.randint(1, 9))) for _ in range(400)} | {"ABC", "a" * 5000}
    terms = ["a", "ab", "Abc", "abca", "caéba", "abcabc", "aabbccaa"]
    df = spark.createDataFrame([(w,) for w in [*words, *words, None]], "word string")
    for distance in (0, 1, 2, 3):
        want = {(t, w, d) for t in terms for w in words if len(w) < 20 and (d := edits(t.lower(), w.lower())) <= distance}
        got = [tuple(r) for r in words_within(df, terms, distance).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_tracks_are_found_by_their_nearest_word(spark, data_root):
    folder = f"{data_root}/sf0.001"
    terms = ("dancnig", "forevr", "sumer")
    want = set()
    for r in _catalog(spark, folder, None).collect():
        for t in terms:
            d = min((edits(t, w.lower()) for w in r.track_name.split()), default=9)
            want |= {(t, r.track_id, d, r.track_name, r.album_title, r.artist_name)} if d <= 2 else set()
    got = [tuple(r) for r in misspelt_catalog_search(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
