"""Write web pages as WARC archives and read them back in parallel.

Archives are plain, uncompressed WARC 1.1 files.  A page whose payload another
page holds too is stored once; the others are ``revisit`` records that name it.

Spark splits a large archive anywhere, so a reader cannot know whether a record
header that it meets is one or stands inside a page about WARC files.  Every
*candidate* header therefore only states where its successor would begin.
Starting from the head of each file, pointers are doubled until all records on
the chain are found; headers inside payloads are on no chain.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.functions.joins import broadcast_bounded
from arcwallet.llm.tables import read_table, written
from arcwallet.session import fresh_run_dir

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"          # ends a header; twice a line end also ends a record
LEAST_SHARED = 1000         # bytes from which equal payloads are stored once
FILE_RECORDS = 100_000


def _lines(*lines: tuple[str, Column]) -> Column:
    """Header lines; those without a value are left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines))


def write_archives(pages: DataFrame, path: str, at: datetime | None = None, least_shared: int = LEAST_SHARED) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new files under ``path``.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of
    ``least_shared`` bytes or more, the page with the largest page_id is stored
    whole and the others refer to it.  Repeated rows have a record each; if that
    page_id is repeated, all its rows are whole.  A missing page_id is written as
    ``none`` and a missing url as the record's id.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    large = pages.where(F.octet_length("html") >= least_shared).select("page_id", "digest")
    whole = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    again = written(large.join(whole, "digest").where("not page_id <=> original").select("page_id", "digest", "original").distinct(), "revisits")
    known = again.select(F.col("page_id").alias("own"), F.col("digest").alias("same"), "original")
    rows = pages.join(known, F.col("page_id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("same")), "left")

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(BLANK))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.lit((at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.regexp_replace(name(F.col("page_id")), "[<>]", ""))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, name(F.col("original")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("body")))
    record = F.concat(F.lit(MAGIC), header, F.lit(BLANK), F.col("body"))
    (rows.withColumn("body", body).select(record.alias("value"))
     .write.option("lineSep", BLANK).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def running(rows: DataFrame, value: Column, how: Callable, name: str, whole: Callable) -> DataFrame:
    """Add ``how`` of ``value`` over all rows of the file up to this one.

    Each block of a file is gone through by itself; ``whole`` puts its part
    together with that of all blocks before it.
    """
    rows = rows.withColumn("_value", value)
    inside = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("file", "block").agg(how("_value").alias("_sum")).select("file", "block", how("_sum").over(upto).alias("_before"))
    return (rows.withColumn("_inside", how("_value").over(inside)).join(before, ["file", "block"])
            .withColumn(name, whole(F.col("_before"), F.col("_inside"))).drop("_value", "_inside", "_before"))


def on_chain(links: DataFrame) -> DataFrame:
    """file and ``at`` of everything that can be reached from place 0 of each file over links from ``at`` to ``next``.

    The reach of all pointers doubles in every round, so a file of a million records takes 20.
    """
    found = written(links.where("at = 0").select("file", "at"), "records")
    jumps = links.select("file", "at", "next")
    places = links.select("file", F.col("at").alias("next"))
    jumps = written(jumps.join(places, ["file", "next"]).select("file", "at", "next"), "jumps")
    while not jumps.isEmpty():
        found = written(found.unionAll(found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))), "records")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = written(jumps.join(further, ["file", "next"]).select("file", "at", F.col("beyond").alias("next")), "jumps")
    return found


def parsed(text: Column) -> list[Column]:
    """What a record says, given its text without the magic; nonsense where no record begins."""
    head, both = F.substring_index(text, BLANK, 1), F.substring_index(text, BLANK, 2)
    http = F.substring(both, F.char_length(head) + len(BLANK) + 1, F.char_length(both))

    def field(name: str, pattern: str, where: Column = head) -> Column:
        return F.regexp_extract(where, rf"(?im)^{name}:[ \t]*{pattern}[ \t]*$", 1)

    length = field("Content-Length", r"(\d{1,18})").try_cast("long")
    payload = F.substring(text.cast("binary"), F.octet_length(both) + len(BLANK) + 1, F.octet_length(head) + length - F.octet_length(both))
    kind = field("WARC-Type", r"(\w+)")
    return [(F.octet_length(head) + len(BLANK) + length).alias("length"), kind.alias("record_type"),
            field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("page_id"),
            field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"),
            field("Content-Length", r"(\d{1,18})", http).try_cast("long").alias("payload_bytes"),
            F.when(kind == "revisit", field("WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(F.sha1(payload)).alias("payload_digest")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages in archives that ``write_archives`` wrote, one row a record.

    page_id (null if it was missing), record_type (response or revisit), refers_to
    (the page that a revisit names), payload_bytes and payload_digest, the SHA-1 in
    hex of the payload as it is stored; for revisits both are those of the payload
    that was left out.  A payload may hold record headers or whole records.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    found = written(pieces.select("file", "block", "row", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"), *parsed(F.col("value"))), "pieces")
    placed = running(found, F.col("size"), F.sum, "end", lambda before, inside: F.coalesce(before, F.lit(0)) + inside)
    placed = written(placed.withColumn("at", F.col("end") - F.col("size") - len(MAGIC)).withColumn("end", F.col("end") - len(MAGIC))
                     .withColumn("next", F.col("at") + len(MAGIC) + F.col("length") + len(BLANK)), "placed")
    records = placed.where("at >= 0").join(on_chain(placed.where("at >= 0 and next > at")), ["file", "at"])
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    # Records whose payload holds the magic lie in several pieces, which are put together again.
    cut = written(records.where("next != end").select("file", "at", "next"), "cut-records")
    near = placed.join(cut.select("file").distinct(), "file", "left_semi").select("file", "block", "row", "at")
    near = near.join(cut.select("file", "at", F.col("at").alias("begins"), F.col("next").alias("until")), ["file", "at"], "left")
    owned = running(near, F.when(F.col("begins").isNotNull(), F.struct("begins", "until")), F.max, "record", F.greatest).where("at < record.until")
    owned = broadcast_bounded(written(owned.select("row", "file", "record.begins", "at"), "cut-pieces"))      # usually few, so texts stay in place
    texts = (pieces.select("row", "value").join(owned, "row").groupBy("file", "begins")
             .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
             .select(F.array_join(F.transform("parts", lambda p: p.value), MAGIC).alias("text")))
    return records.where("next = end").select(*fields).unionAll(texts.select(*parsed(F.col("text"))).select(*fields))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table as WARC archives and list the records found in them."""
    path = fresh_run_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path)
