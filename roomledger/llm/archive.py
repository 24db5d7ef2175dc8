"""Fixity audit of web archives with Merkle trees.

Pages are stored as WARC records one after another in files.  Each record is
hashed; the hashes of a range of offsets make a node, and the nodes of wider
ranges make the levels above, up to one root per file.  Two replicas are
compared at their roots, and only below nodes that differ does the comparison
go on, so a sound file costs one comparison.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.session import shared_dir

#: Offsets that one lowest node covers, and the number of nodes below each higher one.
RANGE_BYTES = 64 << 10
FANOUT = 16
#: Records that one archive file holds, about.
FILE_RECORDS = 2_000


def warc_records(pages: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """Lay pages out as WARC response records.

    Returns ``file``, ``offset``, ``length``, ``page_id`` and ``record``
    (bytes).  Pages are dealt to files by the hash of their id and stand there
    in the order of id, URL and content.  A null URL or page is empty.
    """
    files = max(1, ceil(pages.count() / file_records))
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), html)
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Target-URI: "),
        F.regexp_replace(url, r"\s", "%20"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Length: "),
        F.octet_length(http).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.encode(F.concat(header, http, F.lit("\r\n\r\n")), "UTF-8")
    in_file = Window.partitionBy("file").orderBy("page_id", "record")
    return (
        pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"), "page_id", record.alias("record"))
        .withColumn("length", F.octet_length("record").cast("long"))
        .withColumn("offset", F.sum("length").over(in_file.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .select("file", "offset", "length", "page_id", "record")
    )


def record_digests(records: DataFrame) -> DataFrame:
    """What an audit needs of a replica: each record's place and SHA-256."""
    return records.select("file", "offset", "length", F.sha2("record", 256).alias("sha256"))


def _digest(order: str, *parts: str) -> Column:
    """One hash over rows in their order."""
    rows = F.sort_array(F.collect_list(F.struct(order, *parts)))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(":", *(r[c].cast("string") for c in (order, *parts)))), ","), 256)


def merkle_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes from the lowest level to the roots, as ``file``, ``node``, ``hash``.

    A lowest node covers the records that begin in one range of offsets.
    """
    lowest = digests.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_digest("offset", "length", "sha256").alias("hash"))
    up = lambda below, _: [*below, below[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(_digest("node", "hash").alias("hash"))]
    return reduce(up, range(levels - 1), [lowest])


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find the records in which two replicas differ.

    ``left`` and ``right`` come from :func:`record_digests`.  Returns ``file``,
    ``offset``, ``status`` (``changed``, ``missing`` from the right replica, or
    ``extra`` in it) and both lengths and hashes.  Equal or empty replicas give
    no rows.  Records at one offset of a file are compared as a sorted list.
    """
    shared_dir(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()  # hashed once, read by every level
    end = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, width = 1, RANGE_BYTES
    while width <= end:
        levels, width = levels + 1, width * FANOUT
    trees = list(zip(merkle_levels(left, levels), merkle_levels(right, levels)))
    differing = None
    for a, b in reversed(trees):
        if differing is not None:
            above = differing.withColumnRenamed("node", "parent")
            below = lambda t: t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(above, ["file", "parent"], "left_semi")
            a, b = below(a), below(b)
        a, b = a.withColumnRenamed("hash", "left_hash"), b.withColumnRenamed("hash", "right_hash")
        differing = a.join(b, ["file", "node"], "full").where(~F.col("left_hash").eqNullSafe(F.col("right_hash"))).select("file", "node").checkpoint()

    def suspects(digests: DataFrame, side: str) -> DataFrame:
        inside = digests.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(differing, ["file", "node"], "left_semi")
        values = F.sort_array(F.collect_list(F.struct("length", "sha256")))
        return inside.groupBy("file", "offset").agg(values.alias("v")).select("file", "offset", F.col("v.length").alias(f"{side}_lengths"), F.col("v.sha256").alias(f"{side}_sha256"))

    status = F.when(F.col("right_sha256").isNull(), "missing").when(F.col("left_sha256").isNull(), "extra").otherwise("changed")
    return (
        suspects(left, "left")
        .join(suspects(right, "right"), ["file", "offset"], "full")
        .where(~(F.col("left_sha256").eqNullSafe(F.col("right_sha256")) & F.col("left_lengths").eqNullSafe(F.col("right_lengths"))))
        .select("file", "offset", status.alias("status"), "left_lengths", "right_lengths", "left_sha256", "right_sha256")
    )


def locate_damage(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Audit a replica of archived records and name the page of each damaged one.

    ``page_id`` is null for records that only the replica has.
    """
    found = audit(record_digests(records), record_digests(replica))
    return found.join(records.select("file", "offset", "page_id"), ["file", "offset"], "left")
