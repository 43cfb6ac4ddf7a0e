"""Packing: the same ids as the tokenizers library, whole documents, full
sequences."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.sources.tables import read_table


@cache
def reference_tokenizer():
    return Tokenizer.from_file(packing.vocabulary_path())


def reference_ids(texts):
    tokenizer = reference_tokenizer()
    return [x.ids + [2] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


TEXT = st.text(st.one_of(st.sampled_from(" \n\t'a.Zs1é² \x1c漢"), st.characters(codec="utf-8")), max_size=40)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_ids_equal_those_of_the_tokenizers_library(texts):
    texts = texts + ["<|endoftext|>" + texts[0], "<|endoftext|>".join([*texts, "a", " b"]), " ".join(texts)]
    encode = packing.encoder(packing.vocabulary_path()).encode
    assert [np.frombuffer(encode(t), "<u4").tolist() + [2] for t in texts] == reference_ids(texts)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 60)), st.just(32))
def test_the_plan_gives_every_rank_its_own_room(histogram, size):
    taken, ranks = defaultdict(list), defaultdict(list)
    for s in packing.plan_slots(histogram, size):
        for i in range(s.count):
            ranks[s.length].append(s.first_rank + i)
            at = s.offset + i % s.each * s.length
            taken[s.sequence + i // s.each].append((at, at + s.length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= size
    assert sorted(taken) == list(range(len(taken)))
    # best fit leaves at most one sequence in two less than half full
    assert len(taken) <= max(1, 2 * -(-sum(k * n for k, n in histogram.items()) // size))


def test_documents_are_packed_whole_into_few_sequences(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    ids = dict(zip(docs, reference_ids(docs.values())))
    rows = packing.document_packing(spark, folder).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for doc, whole in ids.items():
        first = len(whole) % 1024 or 1024
        cuts = [0, *range(first, len(whole) + 1, 1024)]
        want = [(k, a, b - a, zlib.crc32(np.array(whole[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(found[doc]) == want
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= 1024
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 1024 + 1


def test_null_empty_and_repeated_rows(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "a b"), (3, "word " * 3000)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), packing.vocabulary_path())
    got = packing.pack(pieces).collect()
    assert sorted(r.length for r in got if r.doc_id != 3) == [1, 1, 1, 3]
    assert sum(r.length for r in got if r.doc_id == 3) > 3000
    assert packing.pack(pieces.limit(0)).collect() == []
