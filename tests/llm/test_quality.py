"""Held-out accuracy of the quality classifier, and its odd cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import quality
from quarry.sources.tables import read_table


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert len(rows) == read_table(spark, folder, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    labels = [(r.quality, rows[r.doc_id]) for r in read_table(spark, folder, "labels").collect()]
    unseen = [(label, row.predicted) for label, row in labels if row.held_out]
    assert len(unseen) > 500
    for wanted in (0, 1):
        part = [predicted == wanted for label, predicted in unseen if label == wanted]
        assert sum(part) / len(part) > 0.97


def test_scores_do_not_depend_on_batches():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=1 << quality.BUCKET_BITS).astype(np.float32)
    texts = ["", None, "a", "ab cd", "é " * 9, "word word word\n\x00", "x" * 70_000] + [f"text {i} of some words" for i in range(40)]
    whole = quality.score_texts(pa.array(texts), weights, 0.1)
    single = np.concatenate([quality.score_texts(pa.array([t], pa.string()), weights, 0.1) for t in texts])
    assert whole == pytest.approx(single, abs=1e-9)


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "y"), (None, "", "z")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert [r.score for r in quality.with_quality_score(docs, model).collect()] == [0.5, 0.5, 0.5]
    assert quality.with_quality_score(docs.limit(0), model).collect() == []
    repeated = spark.createDataFrame([(1, 1), (1, 0), (1, 1), (2, 1)], "doc_id long, quality int")
    assert quality.fit(docs, repeated).weights.shape == (1 << quality.BUCKET_BITS,)
