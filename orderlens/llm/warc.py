"""Web archives (WARC 1.1): writing pages as records, and reading records back from any archive.

Spark's text source cuts archives at every record magic, so large files are read in
splits.  A payload may hold the magic too.  Each piece therefore only claims to be a
record and names the offset of its successor; the records are the claims reachable from
the start of the file, found by pointer jumping over runs of adjoining claims.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.operators.joins import fits_broadcast
from orderlens.sources.storage import shared_root

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits are four base-32 digits."""
    digits = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per page ``(page_id, url, html)`` to archives in a new ``folder``.

    Of pages whose payloads are equal and hold at least ``least_bytes``, the one with the
    smallest ``page_id`` is a response and the others are revisits of it, without a
    payload.  Null html is an empty payload; a null url is left out, and line breaks in a
    url are escaped.  A page without an id revisits an equal page that has one, and is a
    response where there is none.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    seen = rows.where(F.length("payload") >= least_bytes).groupBy("digest")
    copied = seen.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copied = stored(copied, "payloads")
    rows = rows.join(F.broadcast(copied) if fits_broadcast(copied) else copied, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    if least_bytes:
        revisit &= F.length("payload") >= least_bytes

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))

    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit("WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.lit(captured)),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("first")), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
    )
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    length = F.octet_length(body) + len(HTTP) + len(BREAK)
    record = F.concat(F.lit(MAGIC), head, field("Content-Length", length.cast("string")), F.lit(BREAK + HTTP + BREAK), body)
    # Every record ends with two line breaks, which the text sink writes after each row.
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between record magics: ``file, block, place, value``; the first of a file precedes any magic."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)


def _record_columns() -> list[Column]:
    """Header fields, and size and digest of the payload, of a piece ``value`` with its ``head``."""
    content = F.col("value").cast("binary")
    block = F.substring("value", F.length("head") + len(BREAK) + 1, 2**31 - 1)
    http = F.octet_length(F.substring_index(block, BREAK, 1)) + len(BREAK)
    begin = F.octet_length("head") + len(BREAK) + http
    is_http = _header("Content-Type").startswith("application/http")
    begin = F.when(is_http, begin).otherwise(F.octet_length("head") + len(BREAK))
    end = F.octet_length("head") + len(BREAK) + F.col("content_length")
    payload = F.substring(content, (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int"))
    return [
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Record-ID").alias("record_id"),
        F.nullif(_header("WARC-Target-URI"), F.lit("")).alias("url"),
        F.nullif(_header("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    ]


def _with_head(pieces: DataFrame) -> DataFrame:
    headed = pieces.withColumn("head", F.substring_index("value", BREAK, 1))
    return headed.withColumn("content_length", _header("Content-Length").try_cast("long"))


def _reachable(claims: DataFrame) -> DataFrame:
    """The claims ``(file, at, next)`` that a chain of successors connects to the start of their file."""
    order = Window.partitionBy("file").orderBy("at")
    near = claims.withColumn("_after", F.lead("at").over(order)).withColumn("_before", F.lag("next").over(order))
    landed = near.where("next <> _after").select("file", F.col("next").alias("at"), F.lit(True).alias("_landed")).distinct()
    begins = ~F.col("_before").eqNullSafe(F.col("at")) | F.col("_landed").isNotNull()
    runs = near.join(landed, ["file", "at"], "left").withColumn("run", F.sum(begins.cast("long")).over(order))
    runs = stored(runs.select(*claims.columns, "run"), "claims")
    hops = runs.groupBy("file", "run").agg(F.min("at").alias("at"), F.max(F.struct("at", "next"))["next"].alias("next"))
    starts = stored(hops, "runs")
    hops, reached = starts.select("file", "at", "next"), starts.where("at = 0").select("file", "at")
    while True:
        ahead = reached.join(hops, ["file", "at"]).select("file", F.col("next").alias("at"))
        ahead = ahead.join(starts, ["file", "at"], "left_semi").join(reached, ["file", "at"], "left_anti").distinct()
        ahead = stored(ahead, "reached")
        if ahead.isEmpty():
            break
        reached = reached.unionByName(ahead)
        further = hops.select("file", F.col("at").alias("next"), F.col("next").alias("_next"))
        hops = stored(hops.join(further, ["file", "next"]).select("file", "at", F.col("_next").alias("next")), "hops")
    return runs.join(starts.join(reached, ["file", "at"], "left_semi").select("file", "run"), ["file", "run"], "left_semi")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all uncompressed archives in ``folder``.

    Columns are ``file, at`` (the record's offset), ``record_type, record_id, url,
    refers_to, stated_digest, payload_bytes, payload_digest``; the last two describe the
    payload found.  The text of a payload never starts a record.  Reading stops at a record
    without a valid length, and a record cut off by the end of its file is left out.  A
    file's record headers are sorted in one task, so archives should keep to their usual
    size of a few gigabytes.
    """
    found = _with_head(_pieces(spark, folder)).select(
        "file", "block", "place", F.octet_length("value").alias("size"), F.octet_length("head").alias("head_size"), "content_length", *_record_columns()
    )
    order = Window.partitionBy("file").orderBy("block", "place")
    mark = len(MAGIC)
    ends = F.sum(F.col("size") + mark).over(order) - mark
    claims = stored(
        found.withColumn("end", ends)
        .withColumn("at", F.col("end") - F.col("size") - mark)
        .withColumn("next", F.col("at") + mark + F.col("head_size") + F.col("content_length") + 2 * len(BREAK)),
        "pieces",
    ).where("at >= 0")
    records = stored(_reachable(claims.where("next is not null").select("file", "at", "next")), "chain")
    length = claims.groupBy("file").agg(F.max("end").alias("length"))
    records = records.join(length, "file").where("next <= length").select("file", "at", "next")
    whole = claims.join(records.select("file", "at"), ["file", "at"], "left_semi")
    columns = ["file", "at", "record_type", "record_id", "url", "refers_to", "stated_digest", "payload_bytes", "payload_digest"]
    split = records.join(claims.where("next > end").select("file", "at"), ["file", "at"], "left_semi")
    if split.isEmpty():
        return whole.select(columns)
    # Payloads that hold a magic came in several pieces: put those together again.
    held = claims.select("file", "block", "place", "at").join(records.select("file", "at", "next"), ["file", "at"], "left")
    last = Window.partitionBy("file").orderBy("at")
    held = held.withColumn("_record", F.last(F.when(F.col("next").isNotNull(), F.struct("at", "next")), ignorenulls=True).over(last))
    held = held.select("file", "block", "place", F.col("at").alias("_piece"), F.col("_record.at").alias("at"))
    held = held.join(split.select("file", "at"), ["file", "at"], "left_semi")
    texts = _pieces(spark, folder).join(held, ["file", "block", "place"]).groupBy("file", "at")
    joined = texts.agg(F.sort_array(F.collect_list(F.struct("_piece", "value"))).alias("_parts"))
    joined = joined.select("file", "at", F.array_join("_parts.value", MAGIC).alias("value"))
    mended = _with_head(joined).select("file", "at", *_record_columns())
    return whole.where("next <= end").select(columns).unionByName(mended.select(columns))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back, and return what they hold.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url``.  A revisit's payload is that of the response it refers to.  Repeated rows are
    archived as often as they occur.  An empty table gives no rows.
    """
    spark = pages.sparkSession
    folder = f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(pages, folder, least_bytes=least_bytes)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    records = read_archives(spark, folder).withColumn("page_id", page("record_id")).withColumn("refers_to", page("refers_to"))
    first = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"), F.col("payload_bytes").alias("_bytes")
    )
    own = F.col("refers_to").isNull()
    found = records.join(first.where("refers_to is not null").distinct(), ["refers_to", "stated_digest"], "left")
    return found.select(
        "page_id",
        F.when(own, F.col("payload_bytes")).otherwise(F.col("_bytes")).alias("payload_bytes"),
        F.when(own, F.col("payload_digest")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
