"""Web archives (WARC): writing pages as records, and reading records from archives of any origin."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.frames import save

#: Every record starts with this, followed by the minor version; a page's text may hold it as well.
MAGIC = "WARC/1."
#: Ends a record's header, the header of an HTTP message, and each record.
GAP = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(**fields: Column) -> Column:
    """Header lines; those of null values are left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit(MAGIC + "1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
               least: int = 1000, prefix: str = "urn:page:") -> None:
    """Write each page as a record to gzip-compressed archives below ``path``, one file per task.

    A page becomes a ``response`` whose payload is ``html`` in UTF-8 (null: empty), named
    ``prefix`` and its key. Of pages with equal payloads of at least ``least`` bytes, only the one with
    the largest key does; the others become ``revisit`` records that refer to it and hold no payload.
    White space and control characters in a URL are written as ``%20``; a null URL is left out.

    Repeated rows of the largest key all stay responses. Null keys get an empty name and never win.
    Other columns are ignored. Only digests are grouped. The groups of several pages are written first,
    so that Spark knows their size and can join them without moving the pages where they are few.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").alias("id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= least, F.sha2(payload, 256)).alias("same"))
    groups = rows.where("same IS NOT NULL").groupBy("same").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(save(groups.where("n > 1").select("same", "first"), "payloads"), "same", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit(f"<{prefix}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP), F.col("payload")))
    header = _header(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"), WARC_Record_ID=name("id"),
        WARC_Date=F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        WARC_Target_URI=F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.sha1("payload")),
        WARC_Refers_To=F.when(revisit, name("first")), WARC_Profile=F.when(revisit, SAME_PAYLOAD),
        Content_Type=F.when(~revisit, "application/http;msgtype=response"), Content_Length=F.octet_length(block))
    rows.select(F.concat(header, block)).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*<?([^\r\n]*?)>?[ \t]*\r?$", 1), F.lit(""))


def _places(pieces: DataFrame) -> DataFrame:
    """Where each piece of a file starts, counted in bytes, and where the record would end that starts there.

    Rows have ``file``, ``part`` (the task's range of the file), ``n`` (ascending there), ``at`` and ``next``.
    """
    size = F.col("bytes") + len(MAGIC)
    parts = pieces.groupBy("file", "part").agg(F.sum(size).alias("size"))
    before = F.sum("size").over(Window.partitionBy("file").orderBy("part")) - F.col("size")
    parts = parts.select("file", "part", before.alias("before"))
    inside = F.sum(size).over(Window.partitionBy("file", "part").orderBy("n")) - size
    return pieces.withColumn("inside", inside).join(parts, ["file", "part"]).select(
        "file", "part", "n", (F.col("before") + F.col("inside") - len(MAGIC)).alias("at"), "length").withColumn(
        "next", F.col("at") + len(MAGIC) + F.col("length")).drop("length")


def _reachable(places: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the records that a reader meets who starts at the file's first byte.

    Within a task's range, candidates that each end where the next one starts form a chain. Pointer
    jumping then follows the chains' ends: the chains known to be reached double in number each round.
    """
    order = Window.partitionBy("file", "part").orderBy("at")
    nodes = places.where("next IS NOT NULL").withColumn("follows", F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False)))
    nodes = save(nodes.withColumn("chain", F.max(F.when(~F.col("follows"), F.col("at"))).over(order)).drop("follows"), "candidates")
    ends = nodes.groupBy("file", "chain").agg(F.max("next").alias("at"))
    entries = ends.join(nodes.select("file", "at", F.col("chain").alias("to")), ["file", "at"]).select("file", "chain", "to", F.col("at").alias("entry"))
    jumps = save(entries, "jumps")
    reached = nodes.where("at = 0").select("file", "chain", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        ahead = reached.select("file", "chain").join(jumps, ["file", "chain"]).select("file", F.col("to").alias("chain"), "entry")
        reached = save(reached.union(ahead), "reached")
        further = jumps.select("file", F.col("chain").alias("from"), F.col("to").alias("chain"))
        jumps = save(further.join(jumps, ["file", "chain"]).select("file", F.col("from").alias("chain"), "to", "entry"), "jumps")
    return nodes.join(reached, ["file", "chain"]).where("at >= entry").select("file", "at")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, plain or compressed.

    Returns ``file``, ``type``, ``record_id``, ``target_uri``, ``refers_to``, ``payload_digest`` (as the
    header states them, null where it doesn't) and ``payload``: the record's bytes, without the HTTP header
    if it has one.

    Large plain files are read by several tasks. They cut them wherever a record could start, which
    also happens inside payloads that quote a record. Each task states where the record after each
    candidate would start, and only candidates that can be reached from the file's start count. A payload
    that was cut is put together again. Nothing is read after the first broken record of a file. Archives
    without a record give no rows; equal records are all returned.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", GAP, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1).try_cast("long")
    pieces = save(text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                              F.monotonically_increasing_id().alias("n"), "value")
                  .withColumn("bytes", F.octet_length("value").cast("long"))
                  .withColumn("length", F.when(F.col("value").rlike(r"^\d\r\n"), F.octet_length(head) + length + 2 * len(GAP))), "pieces", "zstd")
    places = save(_places(pieces.drop("value")), "places")
    found = places.join(_reachable(places).withColumn("record", F.col("at")), ["file", "at"], "left")
    # The record that a piece belongs to is the last one that starts at it or before, maybe in an earlier range.
    parts = found.groupBy("file", "part").agg(F.max("record").alias("latest"))
    parts = parts.withColumn("earlier", F.max("latest").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.max("record").over(Window.partitionBy("file", "part").orderBy("at"))
    owned = found.withColumn("inside", inside).join(parts.drop("latest"), ["file", "part"]).withColumn("owner", F.coalesce("inside", "earlier"))
    several = owned.where("record IS NULL AND owner IS NOT NULL").select("file", F.col("owner").alias("record")).distinct().withColumn("cut", F.lit(True))
    special = owned.join(several, ["file", "record"], "left").where("record IS NULL OR cut").select("n", "at", "owner", F.lit(True).alias("special"))
    joined = pieces.select("n", "file", F.col("value").cast("binary").alias("value")).join(save(special, "cut-records"), "n", "left")
    again = joined.where("special AND owner IS NOT NULL").groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("cut"))
    glued = F.aggregate(F.slice("cut", 2, F.size("cut")), F.get("cut", F.lit(0))["value"],
                        lambda whole, x: F.concat(whole, F.lit(MAGIC.encode()), x["value"]))
    records = joined.where("special IS NULL").select("file", "value").union(again.select("file", glued.alias("value")))
    records = records.withColumn("head", F.substring_index(F.col("value").cast("string"), GAP, 1))
    start = F.octet_length("head") + len(GAP) + 1
    records = records.withColumn("block", F.substring("value", start, _field("Content-Length").cast("int")))
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), GAP, 1)) + len(GAP) + 1
    is_http = F.coalesce(F.lower(_field("Content-Type")).startswith("application/http"), F.lit(False))
    return records.select(
        "file", _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("record_id"), _field("WARC-Target-URI").alias("target_uri"),
        _field("WARC-Refers-To").alias("refers_to"), _field("WARC-Payload-Digest").alias("payload_digest"),
        F.when(is_http, F.substring("block", http, F.octet_length("block"))).otherwise(F.col("block")).alias("payload"))
