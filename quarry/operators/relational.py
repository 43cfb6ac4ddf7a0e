"""Relational building blocks: pattern filters, grouped reports, top-k,
keyed sampling, per-key lists and latest-row selection.

Every function maps DataFrames to a DataFrame and stays inside Spark's
built-in operators, so Catalyst can push filters into scans, prune columns
and plan partial (map-side) aggregation before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import keyed_uniform

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_any(column: ColumnOrName, patterns: Sequence[str], ignore_case: bool = True) -> Column:
    """True when the value matches any SQL LIKE pattern; NULL never matches.

    With ``ignore_case`` (the default, as in SQLite's LIKE) both sides are
    lower-cased; a case-sensitive prefix pattern reaches the Parquet scan as
    a pushed-down StartsWith filter.
    """
    c = _col(column)
    tests = [c.ilike(p) if ignore_case else c.like(p) for p in patterns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def group_having(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    where: Column | None = None,
    min_sum: float | None = None,
    min_count: int | None = None,
) -> DataFrame:
    """Filter rows, group, and keep groups whose sum and row count exceed
    the thresholds (strictly).  Only the keys are returned."""
    if where is not None:
        df = df.where(where)
    agg = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    cond = F.lit(True)
    if min_sum is not None:
        cond = cond & (F.col("_sum") > F.lit(min_sum))
    if min_count is not None:
        cond = cond & (F.col("_n") > F.lit(min_count))
    return agg.where(cond).select(*keys)


def child_counts(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    label: str,
    count_name: str = "children",
) -> DataFrame:
    """Children per parent row, shown with the parent's label.

    The child side is counted per key before the join, so the shuffle
    carries one row per key instead of every child row, and a parent with
    very many children costs no more than any other.  Parents without a
    child drop out; parents sharing a label stay separate rows.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return parent.select(key, label).join(counts, key, "inner")


def left_join_split(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key`` built as matched pairs plus unmatched
    left rows.

    Gives the same rows as ``left.join(right, key, "left")``.  The matched
    part is an inner join, whose skewed partitions adaptive execution can
    split on either side, so a key holding a large share of ``right`` is
    spread over many tasks; unmatched rows come from an anti join against
    the distinct right keys, which are reduced map-side first.  Left rows
    with a NULL key are kept as unmatched.
    """
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    fill = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns if c != key]
    return matched.unionByName(unmatched.select(*left.columns, *fill))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a bounded top-k
    (TakeOrderedAndProject), not a full sort.  End ``order`` with a unique
    key so ties are decided."""
    return df.orderBy(*order).limit(k)


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int | str = 0) -> DataFrame:
    """Keep each key value with probability ``fraction``, all its rows together.

    The decision depends only on the key and the seed, so the sample is the
    same on every run, whatever the partitioning, and repeated rows stay
    together.
    """
    return df.where(keyed_uniform(key, seed) < F.lit(float(fraction)))


def sample_rows(
    df: DataFrame, fraction: float, seed: int | None = None, key: str | None = None
) -> DataFrame:
    """Bernoulli sample without replacement of about ``fraction`` of the rows.

    With ``key`` the decision is the keyed draw of ``keyed_sample`` (stable
    under repartitioning and retries, copies kept together); without it,
    Spark's per-partition sampler is used, which is repeatable for a given
    seed only while the partitioning stays the same.
    """
    if key is not None:
        return keyed_sample(df, key, fraction, 0 if seed is None else seed)
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def split_rows(
    df: DataFrame, weights: Sequence[float], seed: int | None = None
) -> list[DataFrame]:
    """Disjoint random parts of ``df`` in proportion to ``weights`` (Spark's
    ``randomSplit``).  For splits that must not change with partitioning,
    use ``keyed_split``."""
    return df.randomSplit(list(weights), seed)


def keyed_split(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.7,
    seed: int | str = 0,
    column: str = "split",
) -> DataFrame:
    """Label every row 'train' or 'test' by a repeatable draw on its key."""
    draw = keyed_uniform(key, seed)
    return df.withColumn(
        column, F.when(draw < F.lit(float(train_fraction)), "train").otherwise("test")
    )


def sorted_list(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key, the ascending list of ``value`` with duplicates kept.

    Lists are built partially on each map task and merged after the shuffle.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name))


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str,
    sep: str,
    name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Per key, the values joined by ``sep`` in ``order`` (the SQL
    ``listagg ... WITHIN GROUP (ORDER BY ...)`` fold), and optionally the
    number of rows folded, from the same single aggregation."""
    pairs = F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    folded = df.groupBy(*keys).agg(F.array_sort(pairs).alias("_items"))
    out = [*keys, F.array_join(F.transform("_items", lambda s: s["v"]), sep).alias(name)]
    if count_name:
        out.append(F.size("_items").cast("bigint").alias(count_name))
    return folded.select(*out)


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Uses a ``max_by`` aggregate rather than a ranked window, so each map task
    keeps only its best row per key before the shuffle, and a key holding a
    large share of all rows costs one row of shuffle per task.
    """
    others = [c for c in columns if c not in (key, order)]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_best")
    return df.groupBy(key).agg(F.max(order).alias(order), best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in others], order
    )


def exact_distinct_count(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Number of distinct non-NULL ``value`` per key, exactly.

    De-duplicates (keys, value) first, which spreads a hot key over many
    tasks, then counts per key with map-side partial counts.
    """
    return (
        df.where(F.col(value).isNotNull())
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def sketch_distinct_count(
    df: DataFrame, keys: Sequence[str], value: str, name: str, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct ``value`` per key from theta sketches.

    Each task builds a fixed-size sketch per key (2**lg_k buckets) and only
    sketches are shuffled, so the cost does not grow with repeats or with a
    hot key.  Groups smaller than the sketch are counted exactly; for lg_k=14
    the relative standard error of larger ones is about 0.8%.
    """
    return df.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_k)).alias(name)
    )
