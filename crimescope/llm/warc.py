"""WARC derivatives of captured pages: metadata and plain-text records.

Each response gives two records that refer back to it by WARC-Refers-To: a
"metadata" record with the source's HTTP headers, digests, title and outlinks,
and a "conversion" record with the page's plain text.
"""

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VERSION = "WARC/1.1"
CRLF = "\r\n"
RECORD_END = CRLF + CRLF

# Content that is never shown; an element left open runs to the end of the page.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav"
    r"|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>",
    re.I,
)
TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)


def plain_text(page: str) -> str:
    """The text a reader sees: one line per block, white space folded."""
    text = html.unescape(TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(page: str) -> str:
    """Title and outlinks of a page as warc-fields lines."""
    one_line = lambda s: " ".join(html.unescape(s).split())
    title = TITLE.search(page)
    lines = [f"title: {one_line(title[1])}"] if title else []
    return "".join(x + CRLF for x in lines + [f"outlink: {one_line(''.join(m))}" for m in LINK.findall(page)])


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("fields", StringType())]))
def _read_page(pages: pd.Series) -> pd.DataFrame:
    pages = pages.fillna("")
    return pd.DataFrame({"text": pages.map(plain_text), "fields": pages.map(page_fields)})


def _uuid(*parts):
    name = F.sha2(F.concat_ws("\n", *parts), 256)
    cut = [F.substring(name, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _digest(text):
    return F.concat(F.lit("sha256:"), F.sha2(F.coalesce(text, F.lit("")), 256))


def responses_from_pages(
    pages: DataFrame, id_col: str, url_col: str, html_col: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Response records for pages stored without their HTTP exchange.

    Returns ``id_col``, record_id, target_uri, date, http_headers and payload.
    """
    size = F.coalesce(F.octet_length(html_col), F.lit(0)).cast("string")
    headers = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), size, F.lit(CRLF)
    )
    return pages.select(
        id_col, _uuid(F.lit("response"), F.col(id_col).cast("string"), url_col).alias("record_id"),
        F.col(url_col).alias("target_uri"), F.lit(captured_at).alias("date"), headers.alias("http_headers"),
        F.col(html_col).alias("payload"),
    )


def derivatives(responses: DataFrame, id_col: str) -> DataFrame:
    """Metadata and conversion record of every response.

    ``responses`` has ``id_col``, record_id, target_uri, date, http_headers
    (status line and header lines) and payload (HTML). Returns two rows per
    response row: ``id_col``, warc_type, record_id, refers_to, target_uri,
    date, content_type, block_digest, source_digest (of the response's
    payload), content_length (bytes), header and block. A null payload counts
    as an empty page; a null URI, date or id leaves its header line out.
    Repeated responses give repeated records with the same ids.
    """
    read = responses.select(
        F.col(id_col).alias("id"), F.col("record_id").alias("refers_to"), "target_uri", "date", "http_headers",
        _digest(F.col("payload")).alias("source_digest"), _read_page("payload").alias("page"),
    )
    # HTTP header lines, the status line aside, each under a name of its own.
    sent = F.filter(F.split(F.coalesce("http_headers", F.lit("")), r"\r?\n"), lambda x: x.contains(":"))
    metadata = F.concat(
        F.array_join(F.transform(sent, lambda x: F.concat(F.lit("source-header-"), x, F.lit(CRLF))), ""),
        F.lit("source-payload-digest: "), "source_digest", F.lit(CRLF), F.col("page.fields"),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("mime"), metadata.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("mime"), F.col("page.text").alias("block")),
    )
    records = read.withColumn("made", F.explode(kinds)).select(
        "id", F.col("made.type").alias("warc_type"),
        _uuid(F.col("made.type"), F.col("id").cast("string"), "refers_to").alias("record_id"), "refers_to", "target_uri", "date",
        F.col("made.mime").alias("content_type"), _digest(F.col("made.block")).alias("block_digest"), "source_digest",
        F.octet_length("made.block").cast("long").alias("content_length"), F.col("made.block").alias("block"),
    )
    lines = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Refers-To-Target-URI": "target_uri", "WARC-Date": "date",
        "WARC-Refers-To-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    header = F.concat(
        F.lit(VERSION + CRLF),
        *(F.coalesce(F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit(CRLF)), F.lit("")) for name, c in lines.items()),
    )
    return records.select(
        F.col("id").alias(id_col), *(c for c in records.columns if c not in ("id", "block")), header.alias("header"), "block"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records (header, block) as WARC files, one per task."""
    records.select(F.concat("header", F.lit(CRLF), "block")).write.option("lineSep", RECORD_END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files as header and block; large files are
    split between tasks. A block that holds an empty line and a version line of
    its own is cut there."""
    pieces = spark.read.option("lineSep", RECORD_END + VERSION + CRLF).text(path)
    whole = F.regexp_replace("value", rf"\A{VERSION}\r\n|\r\n\r\n\z", "")
    cut = F.instr(whole, RECORD_END)
    return pieces.select(
        F.concat(F.lit(VERSION + CRLF), F.substring(whole, F.lit(1), cut + 1)).alias("header"),
        F.substring(whole, cut + 4, F.length(whole)).alias("block"),
    )
