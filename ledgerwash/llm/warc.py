"""Web archives: write captures as WARC records, read them and join them again.

A capture is up to three records: the request, the response (or a revisit, when
an earlier response had the same payload) and metadata.  They name each other
through WARC-Concurrent-To.  ``assemble`` joins the records of a capture through
those names into one nested row.

Archives are plain text files, written and read by Spark's own text source.  All
records of an archive begin with the same two lines, the version and the id of
the archive's warcinfo record.  That id is drawn for each archive, so no payload
can hold it, and the reader can split large files at these lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwash.llm.staging import staged
from ledgerwash.session import new_run_dir

#: Payloads below this many bytes are always stored.
MIN_REVISIT_BYTES = 100
_END = "\r\n\r\n"


def _opening(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def _record(kind: F.Column, record_id: F.Column, headers: list[F.Column], block: F.Column) -> F.Column:
    """One record without its opening lines; headers that are null are left out."""
    lines = F.concat_ws("\r\n", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
                        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(lines, F.lit(_END), block)


def first_copies(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``original``, the smallest id with an equal payload.

    ``original`` is null for pages that are stored themselves.
    """
    known = staged(pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").cast("long").alias("bytes")), "payloads")
    groups = known.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    groups = staged(groups.where("copies > 1").drop("copies"), "repeated-payloads")
    later = staged(known.join(groups, "digest").where("page_id > original").select("page_id", "original").distinct(), "revisits")
    return pages.join(later, "page_id", "left").select(
        "*", F.sha2("html", 256).alias("digest"), F.octet_length("html").cast("long").alias("bytes"))


def write_archives(pages: DataFrame, path: str) -> str:
    """Write a request, a response or revisit, and metadata for every page.

    Reads ``page_id``, ``url`` and ``html``; null html is an empty payload, a
    null address is left out, and so is a page without an id.  Rows with one id
    and different payloads are captures of their own; rows that repeat both share
    their requests and metadata.  An empty table gives an archive without captures.
    Returns the archive's id, which reading needs.
    """
    archive = str(uuid.uuid4())
    pages = first_copies(pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.replace(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id is not null"))
    name = lambda page, part: F.concat(F.lit(f"<urn:capture:{archive}:"), F.left("digest", F.lit(8)), F.lit(":"), page.cast("string"), F.lit(f":{part}>"))
    number, revisits = F.col("page_id"), F.col("original").isNotNull()
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    capture = name(number, "response")
    together = F.concat(F.lit("WARC-Concurrent-To: "), capture)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    records = F.array(
        _record(F.lit("request"), name(number, "request"), [together, target], F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + _END))),
        _record(
            F.when(revisits, "revisit").otherwise("response"), capture,
            [target, F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.concat(F.lit("WARC-Refers-To: "), name(F.col("original"), "response"))],
            F.when(revisits, http).otherwise(F.concat(http, "html")),
        ),
        _record(F.lit("metadata"), name(number, "metadata"), [together, target],
                F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id")), F.concat(F.lit("payload-length: "), F.col("bytes")))),
    )
    info = F.concat(F.lit(f"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nContent-Length: 0{_END}"))
    lines = pages.select(F.explode(records).alias("value")).union(pages.sparkSession.range(1).select(info))
    lines.select(F.concat(F.lit(_opening(archive)), "value")).write.option("lineSep", _END).text(path)
    return archive


def _header(name: str) -> F.Column:
    return F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive: ids, type, headers and block, one row each.

    Fails when a block isn't as long as its record says.
    """
    text = spark.read.option("lineSep", _opening(archive)).text(path).where("value <> ''")
    cut = F.instr("value", _END)
    parts = text.select(F.substring("value", F.lit(1), cut - 1).alias("head"), F.substring("value", cut + 4, F.length("value") - cut - 7).alias("block"))
    sound = F.octet_length("block") == _header("Content-Length").cast("long")
    given = lambda name: F.nullif(_header(name), F.lit(""))
    return parts.select(
        _header("WARC-Record-ID").alias("record_id"), _header("WARC-Type").alias("record_type"), given("WARC-Concurrent-To").alias("concurrent_to"),
        given("WARC-Target-URI").alias("target_uri"), given("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(given("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        F.when(sound, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), _header("WARC-Record-ID")))).alias("block"),
    )


def assemble(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per response or revisit, with the requests and metadata of its capture.

    Two records belong together when one names the other in ``concurrent_to``,
    or both name the same record.  Columns: ``capture_id``, ``response`` (a
    struct), and the arrays ``requests`` and ``metadata``, empty when there are
    none.  A request or metadata record without a response is left out.

    ``fields`` names the parts of ``response`` to keep, by default all.  Payloads
    are measured before the join, so without ``payload`` among them none is moved.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit"))
    names = F.explode(F.array_distinct(F.array_compact(F.array("record_id", "concurrent_to"))))
    others = records.where(F.col("record_type").isin("request", "metadata")).select(names.alias("name"), "record_type", "record_id", "target_uri", "block")
    captures = answers.select(names.alias("name"), F.col("record_id").alias("capture_id"))
    part = F.struct("record_id", "target_uri", "block")
    joined = others.join(captures, "name").groupBy("capture_id").agg(
        *[F.collect_set(F.when(F.col("record_type") == kind, part)).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    none = F.array().cast("array<struct<record_id:string,target_uri:string,block:string>>")
    payload = F.expr(f"substring(block, instr(block, '{_END}') + 4)")
    parts = {x: F.col(x) for x in ("record_type", "target_uri", "refers_to", "payload_digest")} | {
        "http_headers": F.substring_index("block", _END, 1), "payload": payload,
        "stored_bytes": F.octet_length(payload).cast("long"), "stored_digest": F.sha2(payload, 256)}
    answer = F.struct(*[parts[x].alias(x) for x in fields or parts])
    return answers.select(F.col("record_id").alias("capture_id"), answer.alias("response")).join(joined, "capture_id", "left").select(
        "capture_id", "response", F.coalesce("requests", none).alias("requests"), F.coalesce("metadata", none).alias("metadata"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and describe each capture's payload."""
    path = f"{new_run_dir(spark, 'warc')}/archive"
    archive = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    measures = ["record_type", "target_uri", "refers_to", "payload_digest", "stored_bytes", "stored_digest"]
    captures = assemble(read_archives(spark, path, archive), measures)
    note = lambda name: F.regexp_extract(F.col("metadata")[0]["block"], rf"{name}: (\d+)", 1).cast("long")
    stored = F.col("response.record_type") == "response"
    return captures.select(
        note("page-id").alias("page_id"),
        F.when(stored, F.col("response.stored_bytes")).otherwise(note("payload-length")).alias("payload_bytes"),
        F.when(stored, F.col("response.stored_digest")).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract("response.refers_to", r":(-?\d+):response>$", 1).cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )
