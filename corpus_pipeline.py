"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept:

1. quality: documents that the classifier rejects go;
2. near duplicates: one document of each group stays;
3. decontamination: documents with benchmark passages go;
4. secrets: credentials are masked, the documents stay;
5. packing: the tokens of every document get their places in sequences of
   1024 tokens.

Each stage's result is written to shared storage and read again, so a lost
executor costs no more than the current stage.  All stages but the last one
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, ngram_join, packing, quality, secrets
from quarry.llm.components import saved
from quarry.sources.tables import read_table


def _enclosed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column ``document``, beside their text: what a stage
    adds then never meets a column of the same name."""
    return docs.select(F.struct("*").alias("document"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels", "doc_id", "quality"))
    return quality.with_quality_score(_enclosed(docs), model).where("score >= 0.3").select("document.*")


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates: five-word
    shingles, a Jaccard similarity of 0.8 or more.  Documents are told apart
    by a row number, as ids may repeat or be missing.  It is stored with them:
    computed anew, it could name other rows.  The texts, most of what is
    stored, are so once only."""
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    placed = saved(numbered, "numbered-documents").withColumn("text", F.col("document.text"))
    found = ngram_join.near_duplicates(placed, "row", width=5, percent=80)
    return placed.join(found.where("row = component_id"), "row", "left_semi").select("document.*")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth occurs in the benchmark."""
    found = decontaminate.benchmark_hits(_enclosed(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.contaminated()).select("document.*")


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    masked = secrets.with_secrets(_enclosed(docs)).withColumn("text", secrets.redacted("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return masked.select(
        *[changed.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema]
    )


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document and where they go: every piece with its
    ``ids`` (little-endian 16-bit numbers), sequence and offset.  ``row`` tells
    documents apart, as ids may repeat or be missing."""
    named = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    pieces = packing.token_pieces(named, packing.vocabulary_path(), id_column="id", id_bytes=2)
    pieces = saved(pieces.select("id.*", "piece", "start", "length", "ids"), "token-pieces")
    # the ids take no part in the ranking, so they are moved once only
    places = packing.pack(pieces.select("row", "piece", "length")).drop("length")
    return pieces.join(places, ["row", "piece"]).select(*pieces.columns, "sequence_id", "offset")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", different_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
