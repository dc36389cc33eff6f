"""Web-archive (WARC) records: reading them, and giving not-modified revisits their content back.

When a crawler finds a page unchanged it stores a revisit record without the page. The content
is that of the latest full response archived earlier for the same address, if the revisit's
validators agree with it; its headers are updated by those of the revisit, as a cache would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.numbering import range_count
from dimforge.session import stored

NOT_MODIFIED = "server-not-modified"
# Headers that describe one message and not the page, so a not-modified answer can't change them.
MESSAGE_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
_END = "\r\n\r\n"
# A response used by more than one in so many revisits is copied to several tasks.
PIECES = 1000


def _fields(block: Column) -> Column:
    """An array of (name, value) from lines of ``Name: value``, names in lower case; other lines are left out."""
    lines = F.filter(F.split(block, "\r\n"), lambda line: F.instr(line, ":") > 1)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
            F.trim(F.substring(line, F.instr(line, ":") + 1, F.length(line))).alias("value"),
        ),
    )


def field(fields: str | Column, name: str) -> Column:
    """The value of the first field of a name, or null."""
    return F.get(F.filter(fields, lambda x: x["name"] == name), F.lit(0))["value"]


def read_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Columns record_id, kind, url, date, profile, status, headers and body from the text of WARC records.

    ``headers`` is an array of (name, value). Missing fields and dates that can't be read are null;
    a null record gives a row of nulls.
    """
    parts = records.select(F.split(record_col, _END, 3).alias("parts"))
    split = parts.select(
        _fields(F.get("parts", F.lit(0))).alias("warc"),
        F.get("parts", F.lit(1)).alias("http"),
        F.coalesce(F.get("parts", F.lit(2)), F.lit("")).alias("body"),
    )
    return split.select(
        field("warc", "warc-record-id").alias("record_id"),
        field("warc", "warc-type").alias("kind"),
        field("warc", "warc-target-uri").alias("url"),
        F.try_to_timestamp(field("warc", "warc-date")).alias("date"),
        F.regexp_extract(field("warc", "warc-profile"), "([^/]+)/*$", 1).alias("profile"),
        F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _fields(F.col("http")).alias("headers"),
        "body",
    )


def canonical_url(url: str) -> Column:
    """The address that variants of a URL share: no scheme, ``www.``, default port, fragment or last slash; host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i:https?)://(?i:www\\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), "/+(?=$|\\?)", ""))


def _validators_agree(mine: str, theirs: str) -> Column:
    """Entity tags decide if both records have one, else dates of last change if both have one; else nothing speaks against it."""
    tag = lambda x: F.regexp_replace(F.col(f"{x}.etag"), "^W/", "")
    changed = lambda x: F.col(f"{x}.modified")
    return F.coalesce(tag(mine) == tag(theirs), changed(mine) == changed(theirs), F.lit(True))


def latest_earlier_response(records: DataFrame) -> DataFrame:
    """For every revisit, record_id and the latest full response of its address before it (``found``, null if none).

    An address may have any number of records, also at one moment: all records are put in order and
    cut into ranges of about equal size, and the last response of an address is carried from range to range.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    about = F.struct("date", "record_id", field("headers", "etag").alias("etag"), field("headers", "last-modified").alias("modified"))
    events = records.where("date is not null and url is not null and record_id is not null").select(
        "record_id",
        canonical_url("url").alias("address"),
        "date",
        about.alias("about"),
        F.when(full, about).alias("response"),
        (F.coalesce(F.col("kind") == "revisit", F.lit(False)) & F.coalesce(F.col("profile") == NOT_MODIFIED, F.lit(False))).alias("revisit"),
    ).where("revisit or response is not null")
    # At one moment revisits come first, so that they only see earlier responses.
    order = [F.col("date"), F.desc("revisit"), F.col("record_id")]
    cut = events.repartitionByRange(range_count(records), "address", *order).withColumn("range", F.spark_partition_id())
    cut = stored(cut, "visits")
    ranges = cut.groupBy("address", "range").agg(F.max("response").alias("last"))
    before = Window.partitionBy("address").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("address", "range", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("address", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = cut.withColumn("here", F.max("response").over(within)).where("revisit")
    return seen.join(carried, ["address", "range"]).select("record_id", "about", F.coalesce("here", "carried").alias("found"))


def _much_used(matched: DataFrame) -> DataFrame:
    """Responses that more than one in ``PIECES`` revisits stand for, fewer than ``PIECES``, with the number of copies to spread them over."""
    piece = matched.count() // PIECES + 1
    uses = matched.where("agrees").groupBy(F.col("response_id").alias("used")).count().where(F.col("count") > piece)
    return uses.select("used", F.ceil(F.col("count") / piece).alias("copies"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every not-modified revisit with the content it stands for.

    Columns: record_id, url, date, outcome, response_id, status, headers and body. The outcome is
    ``resolved``; ``no response`` without an earlier full response of the address; ``changed`` if
    the validators contradict it, which leaves headers and body null; or ``unusable`` for revisits
    without an id, address or date. Of responses at the same moment the greatest id counts.
    Repeated records count once.
    """
    # Read several times below, each time with few columns.
    records = stored(records, "records")
    is_revisit = "kind = 'revisit' and profile = '" + NOT_MODIFIED + "'"
    revisits = records.where(is_revisit).select("record_id", "url", "date", F.col("headers").alias("sent")).distinct()
    matched = latest_earlier_response(records).distinct().select(
        "record_id", F.col("found.record_id").alias("response_id"), F.when(F.col("found").isNotNull(), _validators_agree("about", "found")).alias("agrees")
    )
    matched = stored(matched, "matched-revisits")
    # Copies of a response that very many revisits stand for go to several tasks, each with its share of them.
    much_used = stored(_much_used(matched), "much-used")
    matched = matched.join(F.broadcast(much_used), F.col("response_id") == F.col("used"), "left").drop("used")
    outcome = (
        F.when(F.col("record_id").isNull() | F.col("url").isNull() | F.col("date").isNull(), "unusable")
        .when(F.col("agrees").isNull(), "no response")
        .when(F.col("agrees"), "resolved")
        .otherwise("changed")
    )
    # Revisits without a response have no partner to meet, so they may go anywhere.
    any_number = F.xxhash64("record_id", "url", "date", "sent")
    copy = F.when(F.col("response_id").isNull(), any_number).otherwise(F.coalesce(F.pmod(any_number, F.col("copies")), F.lit(0)))
    linked = revisits.join(matched, "record_id", "left").withColumn("outcome", outcome).withColumn("copy", copy).drop("copies")
    full = records.where("kind = 'response' and status = 200").select(
        F.col("record_id").alias("_id"), "status", F.col("headers").alias("stored"), "body"
    )
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("copies", F.lit(1)) - 1)).alias("_copy")
    full = full.join(F.broadcast(much_used), F.col("_id") == F.col("used"), "left").select("_id", "status", "stored", "body", copies)
    full = full.dropDuplicates(["_id", "_copy"])
    found = (F.col("outcome") == "resolved") & (F.col("response_id") == F.col("_id")) & (F.col("copy") == F.col("_copy"))
    joined = linked.join(full, found, "left")
    update = F.filter("sent", lambda h: ~h["name"].isin(MESSAGE_HEADERS))
    names = F.transform(update, lambda h: h["name"])
    merged = F.concat(F.filter("stored", lambda h: ~F.array_contains(names, h["name"])), update)
    return joined.select(
        "record_id", "url", "date", "outcome", "response_id", "status", F.when(F.col("_id").isNotNull(), merged).alias("headers"), "body"
    )
