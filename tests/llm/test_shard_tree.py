"""The hash tree: balance, confined movement, gapless slots, odd rows."""

import zlib
from collections import Counter

from quarry.llm.shard_tree import Shard, document_shards, regular_tree, with_shard
from quarry.sources.tables import read_table


def shards_of(rows, tree):
    return {r.id: r.shard for r in with_shard(rows, "id", tree).collect()}


def test_weights_decide_shares_and_confine_movement(spark):
    rows = spark.range(40_000)
    tree = [Shard("a", "a1", 0), Shard("a", "a2", 1, 2.0), Shard("b", "b1", 2), Shard("b", "b1", 3, 4.0)]
    before = shards_of(rows, tree)
    counts = Counter(before.values())
    assert all(abs(counts[s.shard] - 5000 * s.weight) < 350 for s in tree)
    heavier = shards_of(rows, tree[:3] + [Shard("b", "b1", 3, 5.0)])
    moved = {(before[i], heavier[i]) for i in before if before[i] != heavier[i]}
    assert moved and all(to in (2, 3) for _, to in moved)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000)
    before, after = shards_of(rows, regular_tree(40)), shards_of(rows, regular_tree(41))
    moved = {after[i] for i in before if before[i] != after[i]}
    assert moved == {40}
    assert 300 < sum(after[i] == 40 for i in after) < 700


def test_documents_are_sized_checked_and_numbered_without_gaps(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, folder, "documents").collect()}
    got = document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    for shard in range(40):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} <= {40}


def test_null_repeated_and_missing_rows(spark, tmp_path):
    rows = [(None, None), (None, "x"), (1, ""), (1, "é" * 3)] * 3
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path)).collect()
    assert len(got) == 12 and len({r.shard for r in got if r.doc_id == 1}) == 1
    assert sorted(r["size"] for r in got) == [16] * 6 + [17] * 3 + [22] * 3
    assert sorted(r.slot for r in got if r.shard == got[0].shard) == list(range(sum(r.shard == got[0].shard for r in got)))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_shards(spark, f"{tmp_path}/none").collect() == []
