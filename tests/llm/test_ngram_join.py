"""The near-duplicate join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.components import connected_components
from quarry.llm.hashing import shingle_sets
from quarry.llm.ngram_join import CELL_BITS, class_counts, frequency_levels, index_entries, near_duplicates, shingle_frequencies
from quarry.sources.tables import read_table


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    return [w for w in lowered.split(" ") if w]


def shingles(text, width):
    w = words_of(text)
    if not w:
        return frozenset()
    return frozenset(tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1)))


def expected(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (key, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), key), key)
    return sorted((key, len(sets[i]), low[find(i)]) for i, (key, _) in enumerate(rows))


def made_up_rows(seed):
    """Random texts with exact copies, near copies of one base and of each
    other, shared passages, tiny texts and blanks of every kind."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = text(120), text(40)
    texts = [" ".join(text(rng.randint(1, 150))) for _ in range(60)]
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("\t".join(copy))
    for _ in range(20):
        texts.append(" ".join(text(10) + passage + text(10)))
    long = text(700)
    for _ in range(15):
        copy = list(long)
        for _ in range(rng.randint(0, 30)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("\n".join(copy))
    texts += ["a", "A", "a b", "a  b", "b a", "", "   ", None, "\x00", "x " * 5000]
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_components_equal_a_comparison_of_all_pairs(spark, width, percent):
    rows = made_up_rows(width)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = near_duplicates(df, width=width, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, width, percent)


def test_odd_rows_have_defined_results(spark):
    rows = [(None, "same words in here now", 1), (7, "same words in here now", 2), (7, "same words in here now", 2), (3, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 1, 7), (7, 1, 7), (7, 1, 7), (3, 0, 3)], key=str)
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (200, 200), (5, 5), (None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_of_any_size_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    levels = rng.integers(0, 80, 1 << CELL_BITS).astype(np.uint8)
    for n in [1, 2, 3, 5, 9, 14, 20, 40, 90, 160, 161, 400, 1500, 6000]:
        for frequent in [0, 8, 60]:
            common = rng.integers(0, 1 << 63, n).astype(np.uint64)
            # as many more on either side as the similarity allows
            more = rng.integers(0, 1 << 63, n * 100 // percent - n).astype(np.uint64)
            cut = rng.integers(0, len(more) + 1)
            one, other = np.concatenate([common, more[:cut]]), np.concatenate([common, more[cut:]])
            a, places_a = index_entries(one, levels, frequent, percent)
            b, places_b = index_entries(other, levels, frequent, percent)
            shared, i, j = np.intersect1d(a, b, return_indices=True)
            assert len(shared), (n, frequent)
            # and one of them leaves room for all that they have in common
            assert np.minimum(len(one) - places_a[i], len(other) - places_b[j]).max() >= n
            assert len(a) <= 6 * len(one)
            if frequent == 0 and 0 not in class_counts(len(one), percent):
                assert (a & np.uint64(1)).all()


def test_stored_documents_are_indexed_by_combinations(spark, data_root):
    texts = read_table(spark, f"{data_root}/sf0.1", "documents", "text")
    levels, frequent = frequency_levels(shingle_frequencies(texts, 4))
    sample = texts.toPandas()["text"]
    paired = [(index_entries(s, levels, frequent, 85)[0] & np.uint64(1)).any() for s in shingle_sets(pa.array(sample), 4) if len(s)]
    print("share of documents with combinations", np.mean(paired))
    assert sum(paired) > 100
