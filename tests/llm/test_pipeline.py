"""The corpus pipeline: what each stage keeps, on stored and on odd rows."""

import os
from collections import defaultdict
from urllib.parse import urlparse

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import vocabulary_path
from quarry.llm.secrets import with_secrets
from quarry.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept[name] = docs.count()
    assert 1000 > kept["quality"] > kept["near duplicates"] > kept["decontamination"] == kept["secrets"] > 600
    assert with_secrets(docs).where("size(secrets) > 0 and not contains(text, '[secret]')").count() == 0
    packed = corpus_pipeline.packed_documents(spark, docs, folder).select("doc_id").distinct()
    assert packed.count() == kept["secrets"]


def test_odd_rows_pass_all_stages(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text, None, None, None), (1, text, "en", "s", 3), (1, text, "en", "s", 3), (2, None, "en", "s", 0), (3, "", "", "", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(packed) == 3 and sorted(r.length for r in packed)[:2] == [1, 1]


def test_packed_pieces_hold_the_tokens_of_every_document(spark):
    rows = [(None, "no id"), (None, "é 漢"), (1, "word " * 3000), (1, "other " * 3000), (2, None), (2, "twice"), (2, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = defaultdict(list)
    for r in corpus_pipeline.packed_documents(spark, docs, "").collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.length and r.offset + r.length <= 1024
        found[r.row, r.doc_id].append((r.piece, ids))
    decode = Tokenizer.from_file(vocabulary_path()).decode
    texts = [(doc, decode([i for _, ids in sorted(pieces) for i in ids][:-1])) for (_, doc), pieces in found.items()]
    assert sorted(texts, key=str) == sorted([(doc, text or "") for doc, text in rows], key=str)


def test_near_duplicates_do_not_depend_on_how_files_are_split(spark, tmp_path):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, text(i % 20)) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/documents")
    found = corpus_pipeline.different_documents(spark, spark.read.parquet(f"{tmp_path}/documents"), "")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)  # all files in one partition from here on
    try:
        kept = [r.text for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(kept) == sorted(text(i) for i in range(20))


def test_near_duplicates_store_each_text_once(spark, tmp_path, monkeypatch):
    size = lambda df: sum(os.path.getsize(urlparse(f).path) for f in df.inputFiles())
    words = "concat_ws(' ', transform(sequence(1, 200), j -> md5(concat(id, ':', j)))) AS text"
    spark.range(200).selectExpr("id AS doc_id", words).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    stored, save = [], corpus_pipeline.saved
    monkeypatch.setattr(corpus_pipeline, "saved", lambda *a: stored.append(save(*a)) or stored[-1])
    assert corpus_pipeline.different_documents(spark, docs, "").count() == 200
    assert sum(map(size, stored)) < 1.2 * size(docs)


def test_columns_named_like_a_stage_s_own_stay_as_they_are(spark, tmp_path):
    own = ["score", "hits", "items", "n_words", "_found", "row", "_row", "component_id", "secrets", "document", "kind"]
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30)) + " password=made-up-for-this-test"
    rows = [(i, text(i % 6), *[f"{c}{i}" for c in own]) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *[f"{c} string" for c in own]]))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), docs.schema)
    kept = docs.collect()
    assert len(kept) == 6 and all("[secret]" in r.text for r in kept)
    assert all(r[c] == f"{c}{r.doc_id}" for r in kept for c in own)
