"""Search for words that may be misspelt, by an inverted index of letter groups.

If a search word is cut into one group of letters more than there may be
mistakes, at least one group is still whole in whatever is meant.  So words are
looked up by their letter groups, and only those found are compared letter by
letter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def words_within(words: DataFrame, terms: Sequence[str], distance: int = 2) -> DataFrame:
    """(term, word, distance) for every ``word`` of ``words`` that up to
    ``distance`` inserted, deleted or replaced characters turn into one of
    ``terms``, ignoring letter case.  Each different word is looked up once."""
    groups = distance + 1
    asked = words.sparkSession.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")
    asked = asked.withColumn("wanted", F.lower("term"))
    edge = lambda i: F.floor(i * F.length("wanted") / groups).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(distance)), lambda i: F.substring(F.col("wanted"), edge(i) + 1, edge(i + 1) - edge(i)))
    asked = asked.select("term", "wanted", F.explode(F.array_distinct(parts)).alias("part"))

    lengths = [len(t) for t in terms] or [0]
    known = words.select("word", F.lower("word").alias("lowered")).distinct()
    known = known.where(F.length("lowered").between(min(lengths) - distance, max(lengths) + distance))
    # groups as long as those of any term that is not too long or too short
    least = F.greatest(F.lit(0), F.floor((F.length("lowered") - distance) / groups)).cast("int")
    most = F.least(F.length("lowered"), F.ceil((F.length("lowered") + distance) / groups)).cast("int")

    def cuts(size):
        starts = F.sequence(F.lit(1), F.length("lowered") - size + 1)
        return F.transform(starts, lambda at: F.substring(F.col("lowered"), at, size))

    cut = F.array_distinct(F.flatten(F.transform(F.sequence(least, most), cuts)))
    known = known.select("word", "lowered", F.explode(cut).alias("part"))
    found = known.join(asked, "part").select("term", "wanted", "word", "lowered").distinct()
    return found.select("term", "word", F.levenshtein("lowered", "wanted", distance).alias("distance")).where("distance >= 0")
