"""Personal data, plain or disguised, with positions in the source text.

Plain mail addresses, IPv4 addresses, card and telephone numbers are found
first.  People also hide them: with look-alike letters and foreign digits,
with numbers spelled out, or with "at" and "dot" for the signs.  A chain of
transducers undoes these disguises.  Each rewrites the text and keeps, for
every character it writes, the source range that it came from.  What is
found in the rewritten text is thus reported where it stands in the source.

Plain findings always stay; a disguised one is added where it covers none of
them.

Defined cases: a null text is empty; repeated rows are reported once each;
other columns are kept; empty tables give no rows.  Positions count
characters (code points); ends are exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: letters and signs that look like Latin ones, then what they look like
LOOKALIKES = str.maketrans("аеорсухіјѕһԛԝАВЕКМНОРСТХІЈЅοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．＋", "aeopcyxijshqwABEKMHOPCTXIJSoABEZHIKMNOPTYX@.+")
#: digits of all scripts
LOOKALIKES |= {c: str(unicodedata.digit(chr(c))) for c in range(128, 0x1FC00) if unicodedata.category(chr(c)) == "Nd"}
LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")

DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
DIGIT_WORD = re.compile(r"(?i)\b(?:%s)\b" % "|".join(DIGIT_WORDS))
SPELLED = re.compile(r"(?i)\b(?:plus )?(?:%s)(?:[ -]+(?:%s)){2,}\b" % (("|".join(DIGIT_WORDS),) * 2))

#: endings by which a written-out address is told from ordinary words
TOP_DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|ca|au|jp|cn|in|br"
LABEL = "[a-z0-9-]{1,60}"
#: "at" and "dot" in brackets, or bare in an address with such an ending
SIGN = re.compile(
    r"(?i) ?[\[({<] ?(at|dot) ?[\])}>] ?"
    rf"|(?<=[a-z0-9]) (at) (?={LABEL}(?: dot {LABEL}){{0,4}} dot (?:{TOP_DOMAINS})\b)"
    rf"|(?<=[a-z0-9]) (dot) (?=(?:{LABEL} dot ){{0,4}}(?:{TOP_DOMAINS})\b)"
)
#: in every text that SIGN matches, and faster to search for
SIGN_HINT = re.compile(r"(?i)[\[({<] ?(?:at|dot) ?[\])}>]| dot ")


class Rewritten(NamedTuple):
    """A text and the source range of each of its characters."""

    text: str
    start: np.ndarray
    end: np.ndarray

    def edited(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """The text with each (start, end, replacement) carried out."""
        text, start, end, at = [], [self.start[:0]], [self.end[:0]], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:a], new]
            start.append(self.start[at:a])
            end.append(self.end[at:a])
            if new:
                start.append(np.full(len(new), self.start[a]))
                end.append(np.full(len(new), self.end[b - 1]))
            at = b
        return Rewritten("".join(text), np.concatenate(start), np.concatenate(end))


def spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn runs of digit words into digits."""
    edits = []
    for run in SPELLED.finditer(text):
        if run[0][:4].lower() == "plus":
            edits.append((run.start(), run.start() + 5, "+"))
        at = None
        for word in DIGIT_WORD.finditer(text, run.start(), run.end()):
            if at is not None:
                edits.append((at, word.start(), ""))
            at = word.end()
            edits.append((word.start(), at, str(DIGIT_WORDS.index(word[0].lower()))))
    return edits


def written_signs(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn written-out signs into the signs."""
    return [(m.start(), m.end(), "@" if m[m.lastindex].lower() == "at" else ".") for m in SIGN.finditer(text)]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their @ outwards, which takes one pass
    however long the words are."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        domain = DOMAIN.match(text, at + 1)
        floor = at + 1
        if domain and before and before[-1] in LOCAL:
            floor = domain.end()
            yield at - len(before) + len(before.rstrip(LOCAL)), floor
        at = text.find("@", floor)


def plain_findings(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, index of the kind) of everything written plainly."""
    for start, end in emails(text):
        yield start, end, 0
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield m.start(), m.end(), 1
    for m in CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            yield m.start(), m.end(), 2
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield m.start(), m.end(), 3


def find_personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, end, index of the kind, disguised) in order of start, then kind."""
    plain = sorted(plain_findings(text))
    hidden = []
    lookalike = not text.isascii() and LOOKALIKE.search(text)
    if lookalike or SIGN_HINT.search(text) or SPELLED.search(text):
        places = np.arange(len(text) + 1)
        seen = Rewritten(text.translate(LOOKALIKES) if lookalike else text, places[:-1], places[1:])
        seen = seen.edited(spelled_digits(seen.text))
        seen = seen.edited(written_signs(seen.text))
        taken, reach = [p[0] for p in plain], [0, *accumulate((p[1] for p in plain), max)]
        for a, b, kind in plain_findings(seen.text):
            start, end = int(seen.start[a]), int(seen.end[b - 1])
            # no plain finding may begin before this one's end and reach into it
            if reach[bisect_left(taken, end)] <= start:
                hidden.append((start, end, kind))
    return sorted([(*p, False) for p in plain] + [(*h, True) for h in hidden], key=itemgetter(0, 2))


FOUND = "array<struct<start:int, end:int, kind:string, rank:int, disguised:boolean>>"


def with_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``personal_data``: an array of (start, end, kind,
    rank of the kind, disguised) in order of start."""

    def scan(texts: pa.Array) -> pa.Array:
        fields = ("start", "end", "kind", "rank", "disguised")
        rows = [
            [dict(zip(fields, (a, b, KINDS[k], k, d))) for a, b, k, d in find_personal_data(t.as_py() or "")] for t in texts
        ]
        kinds = (pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.bool_())
        return pa.array(rows, pa.list_(pa.struct(list(zip(fields, kinds)))))

    return documents.withColumn("personal_data", F.arrow_udf(scan, FOUND)(text_column))


def _listed(found: Column) -> Column:
    name = lambda s: F.when(s["disguised"], F.concat(F.lit("disguised_"), s["kind"])).otherwise(s["kind"])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what is
    written plainly, and the list of all."""
    found = with_personal_data(read_table(spark, data_dir, "documents", "doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
    )
