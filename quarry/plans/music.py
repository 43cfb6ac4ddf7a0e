"""Music-store reporting: artists, albums, tracks, store customers, staff.

Each job is a function of (spark, data_dir, **parameters) that reads the
tables it needs from ``data_dir`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables named like the
inputs; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import full_name, strip_blanks
from quarry.operators.hierarchy import chains_to_top, manager_pairs, reporting_lines, subtree_sums
from quarry.operators.relational import child_counts, left_join_split, ordered_concat
from quarry.operators.word_search import words_within
from quarry.sources.catalog import replace_table
from quarry.sources.tables import read_table


# ---------------------------------------------------------------- artists

def artist_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose name starts with 'Bl', ends with 'y', or contains the
    word 'the' or 'A' between spaces, ignoring case, with one flag per test."""
    a = read_table(spark, data_dir, "artists", "artist_id", "name")
    flags = {
        "starts_bl": F.col("name").ilike("bl%"),
        "ends_y": F.col("name").ilike("%y"),
        "has_the": F.col("name").ilike("% the %"),
        "has_a": F.col("name").ilike("% a %"),
    }
    out = a.select("artist_id", "name", *[v.alias(k) for k, v in flags.items()])
    return out.where(F.col("starts_bl") | F.col("ends_y") | F.col("has_the") | F.col("has_a"))


ARTIST_NAME_PATTERNS_SQL = """
SELECT artist_id, name,
       lower(name) LIKE 'bl%' AS starts_bl,
       lower(name) LIKE '%y' AS ends_y,
       lower(name) LIKE '% the %' AS has_the,
       lower(name) LIKE '% a %' AS has_a
FROM artists
WHERE lower(name) LIKE 'bl%' OR lower(name) LIKE '%y'
   OR lower(name) LIKE '% the %' OR lower(name) LIKE '% a %'
"""


def artists_by_ids(spark: SparkSession, data_dir: str, ids: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Artists whose id is in ``ids``; the IN list reaches the Parquet scan."""
    a = read_table(spark, data_dir, "artists", "artist_id", "name")
    return a.where(F.col("artist_id").isin(list(ids)))


ARTISTS_BY_IDS_SQL = "SELECT artist_id, name FROM artists WHERE artist_id IN (3, 4, 5)"


def _names_starting_a(spark: SparkSession, data_dir: str) -> DataFrame:
    n = read_table(spark, data_dir, "artists", "name")
    return n.where(F.col("name").startswith("a") | F.col("name").startswith("A"))


def _names_ending_e(spark: SparkSession, data_dir: str) -> DataFrame:
    n = read_table(spark, data_dir, "artists", "name")
    return n.where(F.col("name").endswith("e") | F.col("name").endswith("E"))


def artist_name_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names that start with a/A or end with e/E (SQL UNION)."""
    return _names_starting_a(spark, data_dir).union(_names_ending_e(spark, data_dir)).distinct()


def artist_name_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both qualifying bags one after the other, duplicates kept (UNION ALL)."""
    return _names_starting_a(spark, data_dir).unionAll(_names_ending_e(spark, data_dir))


def artist_name_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names in both sets (INTERSECT); planned as a semi join."""
    return _names_starting_a(spark, data_dir).intersect(_names_ending_e(spark, data_dir))


def artist_name_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names starting with a/A that do not end with e/E (EXCEPT);
    planned as an anti join."""
    return _names_starting_a(spark, data_dir).subtract(_names_ending_e(spark, data_dir))


_A_SET = "SELECT name FROM artists WHERE name LIKE 'a%' OR name LIKE 'A%'"
_E_SET = "SELECT name FROM artists WHERE name LIKE '%e' OR name LIKE '%E'"
ARTIST_NAME_UNION_SQL = f"{_A_SET} UNION {_E_SET}"
ARTIST_NAME_UNION_ALL_SQL = f"{_A_SET} UNION ALL {_E_SET}"
ARTIST_NAME_INTERSECT_SQL = f"{_A_SET} INTERSECT {_E_SET}"
ARTIST_NAME_EXCEPT_SQL = f"{_A_SET} EXCEPT {_E_SET}"


# ---------------------------------------------------------------- customers

def distinct_customer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city values as stored; NULL is one row."""
    return read_table(spark, data_dir, "store_customers", "city").distinct()


DISTINCT_CUSTOMER_CITIES_SQL = "SELECT DISTINCT city FROM store_customers"


def city_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (upper, lower, length) forms of customer cities."""
    c = read_table(spark, data_dir, "store_customers", "city")
    return c.select(
        F.upper("city").alias("upper_city"),
        F.lower("city").alias("lower_city"),
        F.length("city").alias("city_length"),
    ).distinct()


CITY_NAME_FORMS_SQL = """
SELECT DISTINCT upper(city) AS upper_city, lower(city) AS lower_city,
       CAST(length(city) AS INTEGER) AS city_length
FROM store_customers
"""

_DIRECTORY_COLUMNS = ("customer_id", "first_name", "last_name", "company", "city", "state", "country")


def _directory(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        "company",
        "city",
        "state",
    ).orderBy(F.col("city").asc_nulls_first(), "customer_id")


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store customer with full name, company and place, by city."""
    return _directory(read_table(spark, data_dir, "store_customers", *_DIRECTORY_COLUMNS))


def north_american_customers(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("Canada", "USA")
) -> DataFrame:
    """Customers in ``countries`` (exact match), by city."""
    c = read_table(spark, data_dir, "store_customers", *_DIRECTORY_COLUMNS)
    return _directory(c.where(F.col("country").isin(list(countries))))


def customer_surname_search(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("Canada", "USA"),
    prefix: str = "M",
) -> DataFrame:
    """Customers in ``countries`` whose surname starts with ``prefix``,
    ignoring case and without trimming, by city."""
    c = read_table(spark, data_dir, "store_customers", *_DIRECTORY_COLUMNS)
    hit = F.lower(F.col("last_name")).startswith(prefix.lower())
    return _directory(c.where(F.col("country").isin(list(countries)) & hit))


def customers_by_surname(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("USA", "Canada")
) -> DataFrame:
    """Customers in ``countries`` (exact match) with their name and place,
    ordered by surname (NULL first), then first name and customer id."""
    c = read_table(spark, data_dir, "store_customers", *_DIRECTORY_COLUMNS)
    return c.where(F.col("country").isin(list(countries))).select(
        "customer_id", "first_name", "last_name", "city", "country"
    ).orderBy(
        F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(), "customer_id"
    )


CUSTOMERS_BY_SURNAME_SQL = """
SELECT customer_id, first_name, last_name, city, country FROM store_customers
WHERE country = 'USA' OR country = 'Canada'
ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, customer_id
"""

_DIRECTORY_SELECT = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, company, city, state
FROM store_customers
"""
CUSTOMER_DIRECTORY_SQL = _DIRECTORY_SELECT + " ORDER BY city ASC NULLS FIRST, customer_id"
NORTH_AMERICAN_CUSTOMERS_SQL = (
    _DIRECTORY_SELECT
    + " WHERE country IN ('Canada', 'USA') ORDER BY city ASC NULLS FIRST, customer_id"
)
CUSTOMER_SURNAME_SEARCH_SQL = (
    _DIRECTORY_SELECT
    + " WHERE country IN ('Canada', 'USA') AND starts_with(lower(last_name), 'm')"
    + " ORDER BY city ASC NULLS FIRST, customer_id"
)


# ---------------------------------------------------------------- catalogue

def _catalog(spark: SparkSession, data_dir: str, term: str | None) -> DataFrame:
    tracks = read_table(spark, data_dir, "tracks", "track_id", "album_id", "name")
    if term is not None:
        tracks = tracks.where(F.lower(F.col("name")).contains(term.lower()))
    albums = read_table(spark, data_dir, "albums", "album_id", "artist_id", "title")
    artists = read_table(spark, data_dir, "artists", "artist_id", "name")
    joined = (
        tracks.withColumnRenamed("name", "track_name")
        .join(albums.withColumnRenamed("title", "album_title"), "album_id")
        .join(artists.withColumnRenamed("name", "artist_name"), "artist_id")
    )
    return joined.select(
        "artist_id", "artist_name", "album_id", "album_title", "track_id", "track_name"
    ).orderBy("artist_id", "track_id")


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track with its album and artist, ordered by artist then track."""
    return _catalog(spark, data_dir, None)


def catalog_search(spark: SparkSession, data_dir: str, term: str = "dancing") -> DataFrame:
    """Tracks whose name contains ``term`` in any letter case, with album
    and artist.  The track filter runs before the joins."""
    return _catalog(spark, data_dir, term)


_CATALOG_SELECT = """
SELECT ar.artist_id, ar.name AS artist_name, al.album_id, al.title AS album_title,
       t.track_id, t.name AS track_name
FROM tracks t JOIN albums al ON t.album_id = al.album_id
JOIN artists ar ON al.artist_id = ar.artist_id
"""
CATALOG_LISTING_SQL = _CATALOG_SELECT + " ORDER BY ar.artist_id, t.track_id"
CATALOG_SEARCH_SQL = (
    _CATALOG_SELECT + " WHERE contains(lower(t.name), 'dancing') ORDER BY ar.artist_id, t.track_id"
)


def misspelt_catalog_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("dancnig", "forevr", "sumer"), distance: int = 2
) -> DataFrame:
    """Tracks with a word that is at most ``distance`` characters away from a
    search word, with album and artist."""
    tracks = read_table(spark, data_dir, "tracks", "track_id", "name")
    words = tracks.select("track_id", F.explode(F.split("name", r"(?U)\s+")).alias("word")).where("word <> ''")
    found = words.join(words_within(words, terms, distance), "word").groupBy("term", "track_id").agg(F.min("distance").alias("distance"))
    return found.join(_catalog(spark, data_dir, None), "track_id").select(
        "term", "track_id", "distance", "track_name", "album_title", "artist_name"
    )


def merged_artists(artists: DataFrame) -> DataFrame:
    """(artist_id, name, kept_id): of artists with one name, ignoring letter case
    and extra white space, the smallest id is kept.  Artists without a name
    keep their own."""
    key = F.lower(F.regexp_replace(strip_blanks("name"), r"(?U)\s+", " "))
    named = artists.select("artist_id", "name", F.when(key != "", key).alias("key"))
    kept = named.where("key is not null").groupBy("key").agg(F.min("artist_id").alias("kept_id"))
    return named.join(kept, "key", "left").select("artist_id", "name", F.coalesce("kept_id", "artist_id").alias("kept_id"))


def artist_duplicates_merge(spark: SparkSession, data_dir: str, table: str = "albums_merged") -> DataFrame:
    """Per artist the id that it is merged into, with the entries and albums of
    the merged artist.  The albums are stored as ``table`` under their merged
    artists."""
    merged = merged_artists(read_table(spark, data_dir, "artists", "artist_id", "name"))
    albums = read_table(spark, data_dir, "albums")
    ids = merged.select("artist_id", "kept_id")
    moved = albums.join(ids, "artist_id", "left").withColumn("artist_id", F.coalesce("kept_id", "artist_id"))
    replace_table(moved.select(*albums.columns), table)
    per_artist = albums.groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"))
    totals = ids.join(per_artist, "artist_id", "left").groupBy("kept_id").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("albums"), F.lit(0)).alias("albums")
    )
    return merged.join(totals, "kept_id").select("artist_id", "name", "kept_id", "entries", "albums")


ARTIST_DUPLICATES_MERGE_SQL = r"""
WITH a AS (SELECT *, nullif(lower(regexp_replace(trim(name), '\s+', ' ', 'g')), '') AS key FROM artists),
m AS (SELECT artist_id, name, CASE WHEN key IS NULL THEN artist_id ELSE min(artist_id) OVER (PARTITION BY key) END AS kept_id FROM a)
SELECT m.artist_id, m.name, m.kept_id, (SELECT count(*) FROM m x WHERE x.kept_id = m.kept_id) AS entries,
       (SELECT count(*) FROM m x JOIN albums b ON b.artist_id = x.artist_id WHERE x.kept_id = m.kept_id) AS albums
FROM m
"""


def album_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per album with the album title; albums without tracks drop out.

    Tracks are counted per album before the join, so the join moves one row
    per album rather than one per track.
    """
    albums = read_table(spark, data_dir, "albums", "album_id", "title")
    tracks = read_table(spark, data_dir, "tracks", "album_id")
    return child_counts(albums, tracks, "album_id", "title", "number_of_tracks")


def long_albums(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Albums with strictly more than ``n`` tracks."""
    return album_track_counts(spark, data_dir).where(F.col("number_of_tracks") > n)


ALBUM_TRACK_COUNTS_SQL = """
SELECT a.album_id, a.title, count(t.track_id) AS number_of_tracks
FROM albums a JOIN tracks t ON a.album_id = t.album_id
GROUP BY a.album_id, a.title
"""
LONG_ALBUMS_SQL = ALBUM_TRACK_COUNTS_SQL + " HAVING count(t.track_id) > 10"


def track_album_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track with its album's title."""
    tracks = read_table(spark, data_dir, "tracks", "track_id", "album_id", "name")
    albums = read_table(spark, data_dir, "albums", "album_id", "title")
    return tracks.join(albums, "album_id").select("track_id", "name", "title")


TRACK_ALBUM_NAMES_SQL = """
SELECT t.track_id, t.name, a.title FROM tracks t JOIN albums a ON t.album_id = a.album_id
"""


def artist_album_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist with each album, artists without albums kept with NULL.

    An artist with very many albums is split across tasks (see
    ``left_join_split``) instead of being buffered in one.
    """
    artists = read_table(spark, data_dir, "artists", "artist_id")
    albums = read_table(spark, data_dir, "albums", "album_id", "artist_id")
    return (
        left_join_split(artists, albums, "artist_id")
        .select("artist_id", "album_id")
        .orderBy(F.col("album_id").asc_nulls_first(), "artist_id")
    )


ARTIST_ALBUM_LEFT_JOIN_SQL = """
SELECT ar.artist_id, al.album_id
FROM artists ar LEFT JOIN albums al ON al.artist_id = ar.artist_id
ORDER BY al.album_id ASC NULLS FIRST, ar.artist_id
"""


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist row: albums, tracks on them and total playing time.

    Aggregates bottom-up (tracks per album, then albums per artist) so each
    join moves pre-aggregated rows; artists without albums get zeros.
    """
    tracks = read_table(spark, data_dir, "tracks", "album_id", "milliseconds")
    albums = read_table(spark, data_dir, "albums", "album_id", "artist_id")
    artists = read_table(spark, data_dir, "artists", "artist_id", "name")
    per_album = tracks.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("t"), F.sum("milliseconds").alias("ms")
    )
    per_artist = (
        albums.join(per_album, "album_id", "left")
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("albums"),
            F.sum(F.coalesce("t", F.lit(0))).alias("tracks"),
            F.sum(F.coalesce("ms", F.lit(0))).alias("total_ms"),
        )
    )
    return artists.join(per_artist, "artist_id", "left").select(
        "artist_id",
        "name",
        F.coalesce("albums", F.lit(0)).cast("bigint").alias("albums"),
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("total_ms", F.lit(0)).cast("bigint").alias("total_ms"),
    )


ARTIST_CATALOG_SUMMARY_SQL = """
SELECT ar.artist_id, ar.name,
       count(DISTINCT al.album_id) AS albums,
       count(t.track_id) AS tracks,
       CAST(coalesce(sum(t.milliseconds), 0) AS BIGINT) AS total_ms
FROM artists ar
LEFT JOIN albums al ON al.artist_id = ar.artist_id
LEFT JOIN tracks t ON t.album_id = al.album_id
GROUP BY ar.artist_id, ar.name
"""


def track_title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words of every track name: total occurrences and the
    number of distinct tracks using each.

    Each track row is one track (track ids are unique), so a word's first
    position within a name marks one track using it.  Both counts then come
    from a single aggregation by word that combines map-side, so only about
    one row per distinct word and task is shuffled, however many tracks
    there are and however common a word is.
    """
    t = read_table(spark, data_dir, "tracks", "name")
    words = F.split(F.lower(F.col("name")), r"(?U)\s+")
    exploded = t.select(words.alias("words"), F.posexplode(words).alias("pos", "word")).where(
        F.col("word") != ""
    )
    first_in_name = (F.array_position("words", F.col("word")) == F.col("pos") + 1).cast("bigint")
    return exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(first_in_name).alias("tracks"),
    )


TRACK_TITLE_WORD_COUNTS_SQL = """
WITH w AS (
  SELECT track_id, unnest(string_split_regex(lower(name), '\\s+')) AS word FROM tracks
)
SELECT word, count(*) AS occurrences, count(DISTINCT track_id) AS tracks
FROM w WHERE word <> '' GROUP BY word
"""


def track_name_contains(spark: SparkSession, data_dir: str, needle: str = "old") -> DataFrame:
    """Tracks whose name contains ``needle`` literally and case-sensitively;
    the test is pushed into the Parquet scan."""
    t = read_table(spark, data_dir, "tracks", "track_id", "name")
    return t.where(F.col("name").contains(needle))


TRACK_NAME_CONTAINS_SQL = "SELECT track_id, name FROM tracks WHERE contains(name, 'old')"


def album_tracklist_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per album, its track names in track-id order joined by ' / ', and the
    number of tracks."""
    t = read_table(spark, data_dir, "tracks", "track_id", "album_id", "name")
    return ordered_concat(t, ["album_id"], "name", "track_id", " / ", "tracklist", "tracks")


ALBUM_TRACKLIST_TEXT_SQL = """
SELECT album_id, string_agg(name, ' / ' ORDER BY track_id) AS tracklist, count(*) AS tracks
FROM tracks GROUP BY album_id
"""


# ---------------------------------------------------------------- staff

_STAFF = ("employee_id", "first_name", "last_name", "reports_to")


def staff_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paired with the manager they report to; the root and
    employees whose manager id is unknown drop out."""
    s = read_table(spark, data_dir, "staff", *_STAFF)
    return manager_pairs(s, "employee_id", "reports_to", "first_name", "last_name")


STAFF_MANAGERS_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee,
       e.reports_to AS manager_id, m.first_name || ' ' || m.last_name AS manager
FROM staff e JOIN staff m ON e.reports_to = m.employee_id
"""


def staff_reporting_lines(
    spark: SparkSession,
    data_dir: str,
    root_id: int = 1,
    suffix: str = " reports to himself",
) -> DataFrame:
    """Every employee with the manager's name, NULL when unknown; the root
    row is labelled with its own name and ``suffix``."""
    s = read_table(spark, data_dir, "staff", *_STAFF)
    return reporting_lines(s, "employee_id", "reports_to", "first_name", "last_name", root_id, suffix)


STAFF_REPORTING_LINES_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee,
       CASE WHEN e.employee_id = 1 THEN e.first_name || ' ' || e.last_name || ' reports to himself'
            ELSE m.first_name || ' ' || m.last_name END AS manager
FROM staff e LEFT JOIN staff m ON e.reports_to = m.employee_id
"""


def staff_management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's depth below the top of its chain, the topmost
    reachable manager, and whether the chain ends at the root."""
    s = read_table(spark, data_dir, "staff", "employee_id", "reports_to")
    return chains_to_top(s, "employee_id", "reports_to")


STAFF_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE walk(employee_id, cur, depth, path, looped) AS (
  SELECT employee_id, employee_id, 0, [employee_id], false FROM staff
  UNION ALL
  SELECT w.employee_id, s.employee_id, w.depth + 1, list_append(w.path, s.employee_id),
         list_contains(w.path, s.employee_id)
  FROM walk w JOIN staff c ON c.employee_id = w.cur
  JOIN staff s ON s.employee_id = c.reports_to
  WHERE NOT w.looped
),
last AS (
  SELECT employee_id, arg_max(cur, depth) AS top_id, max(depth) AS depth, bool_or(looped) AS looped
  FROM walk GROUP BY employee_id
)
SELECT l.employee_id, CAST(l.depth AS INTEGER) AS depth, l.top_id,
       (t.reports_to IS NULL AND NOT l.looped) AS reaches_root
FROM last l JOIN staff t ON t.employee_id = l.top_id
"""


def manager_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee the revenue from the customers it supports, and that of its
    whole team: itself and everyone below it.

    Invoices are summed per customer and customers per employee before the
    sums climb the management tree; a repeated invoice counts once.
    """
    money = "decimal(20,2)"
    invoices = read_table(spark, data_dir, "invoices", "invoice_id", "customer_id", "total").dropDuplicates(["invoice_id"])
    spent = invoices.groupBy("customer_id").agg(F.sum("total").alias("spent"))
    customers = read_table(spark, data_dir, "store_customers", "customer_id", "support_rep_id")
    own = customers.where(F.col("support_rep_id").isNotNull()).join(spent, "customer_id", "left").groupBy("support_rep_id").agg(
        F.count(F.lit(1)).alias("team_customers"), F.coalesce(F.sum("spent"), F.lit(0)).cast(money).alias("own_revenue")
    )
    staff = read_table(spark, data_dir, "staff", "employee_id", "reports_to")
    staff = staff.join(own.withColumnRenamed("support_rep_id", "employee_id"), "employee_id", "left").select(
        "employee_id",
        "reports_to",
        F.lit(1).cast("bigint").alias("team_size"),
        F.coalesce("team_customers", F.lit(0)).alias("team_customers"),
        F.coalesce("own_revenue", F.lit(0)).cast(money).alias("own_revenue"),
    )
    members = staff.withColumn("team_revenue", F.col("own_revenue"))
    teams = subtree_sums(members, "employee_id", "reports_to", ["team_size", "team_customers", "team_revenue"])
    return teams.join(staff.select("employee_id", "own_revenue"), "employee_id").select(
        "employee_id", "team_size", "team_customers", "own_revenue", "team_revenue"
    )


MANAGER_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE team(boss, member) AS (
  SELECT employee_id, employee_id FROM staff
  UNION
  SELECT t.boss, s.employee_id FROM team t JOIN staff s ON s.reports_to = t.member
),
spent AS (SELECT customer_id, sum(total) AS spent FROM (SELECT DISTINCT ON (invoice_id) * FROM invoices) GROUP BY 1),
own AS (
  SELECT s.employee_id, count(c.customer_id) AS customers, coalesce(sum(p.spent), 0) AS revenue
  FROM staff s LEFT JOIN store_customers c ON c.support_rep_id = s.employee_id
  LEFT JOIN spent p ON p.customer_id = c.customer_id GROUP BY 1
)
SELECT t.boss AS employee_id, count(*) AS team_size, CAST(sum(m.customers) AS BIGINT) AS team_customers,
       any_value(b.revenue) AS own_revenue, sum(m.revenue) AS team_revenue
FROM team t JOIN own m ON m.employee_id = t.member JOIN own b ON b.employee_id = t.boss
GROUP BY 1
"""


def track_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and playing time per album and unit price."""
    t = read_table(spark, data_dir, "tracks", "album_id", "unit_price", "milliseconds")
    return t.groupBy("album_id", "unit_price").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("milliseconds").alias("total_ms")
    )


TRACK_PRICE_SUMMARY_SQL = """
SELECT album_id, unit_price, count(*) AS tracks, sum(milliseconds) AS total_ms FROM tracks GROUP BY ALL
"""
