"""Secret scan with multipart credential linking.

Some findings stand for themselves: assignments to a key or password, access
key ids, long hexadecimal strings.  Others are weak: a 40-character string or
a service host name is mostly harmless.  Such a candidate is reported only if
a complementary part stands near it: a secret near an access id, an endpoint
near both.  The parts are joined by interval: both lie in one scope, a
stretch of the text of fixed length.

All steps are column functions and joins.  Texts are read once; only the
positions of findings take part in the joins, and a scope holds a bounded
number of them, however long or repetitive the text is.

Defined cases: a null text is empty; repeated rows are reported once each;
rows without an id are kept; other columns are left out; empty tables give
no rows.  Positions count characters (code points); ends are exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import saved
from quarry.sources.tables import read_table


class Part(NamedTuple):
    """A kind of finding; matches are dropped unless ``group`` of the pattern
    has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: findings that stand for themselves
STRONG = [Part("assign", ASSIGN, 2, 6), Part("access", "AKIA[A-Z0-9]+", 0, 20), Part("hex", "(?<![0-9a-f])[0-9a-f]{24,}")]
#: parts of a credential that are harmless alone: its secret half, a service address
WEAK = [
    Part("secret", "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Part("endpoint", "https?://[A-Za-z0-9][A-Za-z0-9.:-]*"),
]
PARTS = STRONG + WEAK
#: characters between the starts of two parts of one credential, at most
SCOPE = 400


def _lengths(found: Column) -> Column:
    return F.transform(found, F.length)


def find_parts(documents: DataFrame, text_column: str) -> DataFrame:
    """(row, kind, start, end) of every match in every different text,
    leftmost first and without overlap within a kind; ``row`` is the text's
    digest."""
    text = F.coalesce(text_column, F.lit(""))
    found = documents.select(
        F.md5(text).alias("row"), text.alias("text"), *[F.regexp_extract_all(text, F.lit(p.pattern), F.lit(0)).alias(p.kind) for p in PARTS]
    )

    def measured(p: Part) -> Column:
        """Lengths of each match, of its group and of the text before it."""
        group = F.regexp_extract_all("text", F.lit(p.pattern), F.lit(p.group)) if p.group else F.col(p.kind)
        gaps = F.slice(_lengths(F.split("text", p.pattern, -1)), 1, F.size(p.kind))
        zipped = F.arrays_zip(gaps.alias("gap"), _lengths(F.col(p.kind)).alias("size"), _lengths(group).alias("sized"))
        return F.when(F.size(p.kind) > 0, F.struct(F.lit(p.kind).alias("kind"), F.lit(p.least).alias("least"), zipped.alias("m")))

    lists = found.where(" or ".join(f"size({p.kind}) > 0" for p in PARTS)).select(
        "row", F.explode(F.array_compact(F.array(*map(measured, PARTS)))).alias("f")
    ).distinct()
    matches = lists.select("row", "f.kind", "f.least", F.posexplode("f.m").alias("n", "m"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)
    placed = matches.select("row", "kind", "least", "m", end.alias("end")).where("m.sized >= least")
    return placed.select("row", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end")


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Those of ``parts`` with one of ``others`` in scope: an interval join
    over cells as long as a scope."""
    cell = F.floor(F.col("start") / scope)
    left = parts.withColumn("cell", cell)
    right = others.select(
        "row", F.col("start").alias("near"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    )
    close = F.abs(F.col("start") - F.col("near")) <= scope
    return left.join(right, ["row", "cell"]).where(close).select("row", "kind", "start", "end").distinct()


def link_credentials(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong findings, and the weak ones that complete a credential: a
    secret near an access id, and an endpoint near an access id and any kind
    of secret."""
    access = parts.where("kind = 'access'")
    secrets = _near(parts.where("kind = 'secret'"), access, scope)
    any_secret = parts.where("kind in ('assign', 'hex')").union(secrets)
    endpoints = _near(_near(parts.where("kind = 'endpoint'"), access, scope), any_secret, scope)
    return parts.where(F.col("kind").isin([p.kind for p in STRONG])).union(secrets).union(endpoints)


def with_secrets(documents: DataFrame, text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, rank, end, kind) in
    order of start, then of kind as listed in ``PARTS``."""
    parts = saved(find_parts(documents, text_column), "secret-parts")
    rank = F.array_position(F.array(*[F.lit(p.kind) for p in PARTS]), F.col("kind"))
    found = link_credentials(parts, scope).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("secrets")
    )
    none = F.array().cast(found.schema["secrets"].dataType)
    rows = documents.drop("secrets").withColumn("_row", F.md5(F.coalesce(text_column, F.lit(""))))
    joined = rows.join(found.withColumnRenamed("row", "_row"), "_row", "left")
    return joined.select(*rows.drop("_row").columns, F.coalesce("secrets", none).alias("secrets"))


def redacted(text_column: str, mark: str = "[secret]") -> Column:
    """The text with each of its ``secrets`` replaced by ``mark``; findings
    that overlap become one."""
    text = F.col(text_column)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def skip(s: Column, found: Column) -> Column:
        piece = F.concat(F.substring(text, s["at"] + 1, found["start"] - s["at"]), F.lit(mark))
        new = F.when(found["start"] >= s["at"], F.concat(s["kept"], F.array(piece))).otherwise(s["kept"])
        return F.struct(F.greatest(s["at"], found["end"]).cast("int").alias("at"), new.alias("kept"))

    spans = F.transform("secrets", lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end")))
    rest = lambda s: F.concat(F.array_join(s["kept"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size("secrets") > 0, F.aggregate(spans, state, skip, rest)).otherwise(text)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts, a digest of the strong findings
    and the list of all."""
    found = with_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["rank"] <= len(STRONG))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(p.kind).alias(f"n_{p.kind}") for p in STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
