"""Derived web-archive records: metadata and plain text from responses.

Every response record gives two new ones.  The metadata record lists what
the server said and what the page holds; the conversion record has the
visible text.  Both name the response they come from, its address, date and
payload digest, and carry a digest of their own content.  Record ids follow
from the source, so a repeated run writes the same records.  Bodies sent in
chunks or compressed (gzip, deflate) are read; images and other files that are
not texts have a metadata record only.

Defined cases: records of other types are left out; a null block is empty;
a response without an id is not referred to, and its records' ids follow
from its content; repeated responses give repeated records; bytes that do
not fit the declared character set are replaced; an empty table gives no
rows; other columns than ``headers`` and ``block`` are left out.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
#: content types that hold a text; none given counts as one
TEXTS = re.compile(r"(?i)\s*(?:\Z|;|text/|application/(?:[\w.-]+\+)?(?:xml|json|javascript)\b|application/xhtml)")
#: where a tag's name ends: <title> is a title, <title-card> is not
NAMED = r"(?=[\s/>]|\Z)"
#: what a browser does not show; an unclosed element reaches the end.  A head
#: holds nothing but these and empty elements: all else ends it and is shown,
#: also where its end tag is left out
HIDDEN = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|noframes|title){NAMED}.*?(?:</\1\s*>|\Z)")
TITLE = re.compile(rf"(?is)<title{NAMED}[^>]*(?:>|\Z)(.*?)(?:</title\s*>|\Z)")
#: what matters for links: an opening tag, its end, an address
LINK_PARTS = re.compile(r"(?i)(<a(?=\s))|>|(?<=[\s\"'/])(href\s*=\s*)")
VALUE = re.compile(r"""(?s)"([^"]*)"|'([^']*)'|([^\s>"']+)""")
BREAK = re.compile(
    rf"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul){NAMED}[^>]*(?:>|\Z)"
)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible_text(page: str) -> str:
    """The text of a page, one line for each block of it."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))


def outlinks(page: str) -> list[str]:
    """Where the page's links lead, as written."""
    found, inside, at = [], False, 0
    while part := LINK_PARTS.search(page, at):
        at = part.end()
        value = VALUE.match(page, at) if inside and part[2] else None
        if value:
            found.append(" ".join(html.unescape(value[value.lastindex]).split()))
            at = value.end()
        inside = bool(part[1]) or (inside and bool(part[2]) and not value)
    return found


def split_response(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """The header fields (names in lower case, repeated ones too) and the body
    of an HTTP response; all is body if it does not start with a status line."""
    if not block.startswith(b"HTTP/"):
        return [], block
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")[1:]
    fields = [line.partition(":") for line in lines if ":" in line]
    return [(name.strip().lower(), value.strip()) for name, _, value in fields], body


def joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks; one that is not is left as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else body


def decoded_page(fields: dict[str, str], body: bytes) -> str:
    """The text of a body as its header fields say it is written.  Where they
    are wrong, as much is read as can be."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    packed = fields.get("content-encoding", "").lower()
    if "gzip" in packed or "deflate" in packed:
        for window in (47, -15):  # with a gzip or zlib header, or bare
            try:
                body = zlib.decompressobj(window).decompress(body)
                break
            except zlib.error:
                continue
    declared = re.search(r"charset\s*=\s*[\"']?([\w-]+)", fields.get("content-type", ""), re.I)
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except (LookupError, ValueError):  # unknown, or not for texts of this kind
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes) -> list[dict]:
    """The metadata and, if it is a text, the conversion record of one
    response."""
    fields, body = split_response(block)
    content = dict(reversed(fields))  # of repeated fields the first one holds
    written = TEXTS.match(content.get("content-type", ""))
    page = decoded_page(content, body) if written else ""
    source, payload = headers.get("WARC-Record-ID"), headers.get("WARC-Payload-Digest") or digest(body)
    title = TITLE.search(page)
    facts = [f"http-{name}: {value}" for name, value in fields]
    facts += [f"title: {' '.join(html.unescape(title[1]).split())}"] if title else []
    facts += [f"source-payload-digest: {payload}"]
    facts += [f"outlink: {link}" for link in outlinks(page)]
    contents = {
        "metadata": ("application/warc-fields", "\r\n".join(facts) + "\r\n"),
        "conversion": ("text/plain; charset=utf-8", visible_text(page)),
    }
    if not written:
        del contents["conversion"]
    out = []
    for kind, (content_type, text) in contents.items():
        data = text.encode("utf-8", "replace")
        record = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source or digest(block)}#{kind}')}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Source-Payload-Digest": payload,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        out.append({"headers": [(k, v) for k, v in record.items() if v is not None], "block": data.decode()})
    return out


def derived_records(records: DataFrame) -> DataFrame:
    """The records derived from the responses among ``records``, which have
    ``headers`` (map of WARC header fields) and ``block`` (binary).  Columns:
    ``type``, ``record_id``, ``refers_to``, ``target_uri``, all ``headers``
    and the text ``block``."""
    kind = pa.list_(pa.struct([("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())]))

    def convert(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(headers.to_pylist(), blocks)
        return pa.array([derive(dict(h or ()), b.as_py() or b"") for h, b in pairs], kind)

    convert = F.arrow_udf(convert, "array<struct<headers:map<string,string>, block:string>>")
    responses = records.where(F.lower(F.col("headers")["WARC-Type"]) == "response")
    made = responses.select(F.explode(convert("headers", "block")).alias("r"))
    field = lambda name: F.col("r.headers")[name]
    return made.select(
        field("WARC-Type").alias("type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("target_uri"),
        "r.headers",
        "r.block",
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files."""
    lines = F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"))
    text = records.select(F.concat(head, "block").alias("value"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
