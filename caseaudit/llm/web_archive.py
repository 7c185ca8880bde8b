"""Web archives (WARC) with an index, and range reads through it.

Spark's text writer produces the archives, with the record terminator as its
line separator, so its commit protocol and every file system it supports
apply.  Which records refer to others, and where each one lies, follows from
their digests and sizes alone; the payloads themselves move once, to the task
that writes their archive.  Reading takes any selection of index rows, sorts them by place and
fetches neighbours in one range read.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.llm.common import dropping_shuffle_files, staging

# Payload bytes per archive.
ARCHIVE_BYTES = 32 << 20
# What a record takes beside its payload, about.
HEAD_BYTES = 600
# Archives are written in so many parts, one after the other, which divides the disk that moving payloads needs.
PARTS = 4
# Ranges at most this far apart are read together, up to this many bytes.
GAP, READ = 64 << 10, 8 << 20
_END = "\r\n\r\n"

INDEX = ("page_id BIGINT, url STRING, path STRING, start BIGINT, length BIGINT, digest STRING, "
         "record_type STRING, refers_to BIGINT")
RECORD = ("page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload BINARY, "
          "payload_bytes BIGINT, payload_digest STRING")


def _base32_sha1(payload: Column) -> Column:
    """Base-32 SHA-1: each five hexadecimal digits are four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit(""))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _head() -> Column:
    """A record up to its payload; a revisit repeats the HTTP head without the payload."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END))
    revisits = F.col("refers_to").isNotNull()
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    revisit = F.concat(line("WARC-Refers-To", _record_id(F.col("refers_to"))), line("WARC-Profile", F.lit(
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    return F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisits, revisit).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", (F.octet_length(http) + _held_bytes()).cast("string")), F.lit(_END), http)


def _held_bytes() -> Column:
    """Payload bytes that the record itself holds."""
    return F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Returns the index, written beside the archives.  Of records with equal
    payloads of at least ``min_revisit_bytes`` the one with the largest
    ``page_id`` holds the payload and the others refer to it; rows that share
    that ``page_id`` all hold it.  NULL html is an empty payload.  An empty
    table gives an empty index and no archive.
    """
    spark = pages.sparkSession
    payloads = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    payloads = payloads.withColumn("digest", _base32_sha1(F.col("payload")))
    with staging(spark) as put:
        rows = put(payloads.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias(
            "payload_bytes")), "page-digests")
        total = rows.select(F.sum(F.col("payload_bytes") + HEAD_BYTES)).first()[0]
        if total is None:
            spark.createDataFrame([], INDEX).write.parquet(f"{folder}/index")
            return spark.read.schema(INDEX).parquet(f"{folder}/index")
        archives = int(1 + total // archive_bytes)
        repeated = (rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
        # Records are dealt to archives by page and digest, and so are the payloads below.
        dealt = [F.coalesce("page_id", F.lit(-2 ** 63)).alias("page"), "digest"]
        refers = F.when(F.coalesce(F.col("page_id") < F.col("holder"), F.col("holder").isNotNull()
                                   & F.col("page_id").isNull()), F.col("holder"))
        records = put(
            rows.join(repeated, "digest", "left").withColumn("refers_to", refers)
            .select("page_id", "url", *dealt, "payload_bytes", "refers_to").withColumn("archive", F.pmod(
                F.hash("page", "digest"), F.lit(archives)))
            .withColumn("length", F.octet_length(_head()) + _held_bytes()), "records")
        order = ["page_id", "digest", "url"]
        archive = F.pmod(F.hash("page", "digest"), F.lit(archives)).alias("archive")
        # What a record refers to travels in a row of its own beside the payloads, which saves a join of them.
        referring = records.where("refers_to IS NOT NULL").select("page", "digest", "refers_to").distinct()
        held = payloads.select("page_id", "url", "payload", *dealt)
        same = Window.partitionBy("archive", "page", "digest")
        both = held.unionByName(referring, allowMissingColumns=True).withColumn("archive", archive)
        for part in range(min(PARTS, archives)):
            written = (
                both.where(F.col("archive") % PARTS == part).repartition(archives, "archive")
                .withColumn("refers_to", F.max("refers_to").over(same)).where("payload IS NOT NULL")
                .withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
                .select("archive", *order, F.when(F.col("refers_to").isNull(), F.concat(_head(), F.col("payload")))
                        .otherwise(_head()).alias("value"))
                .sortWithinPartitions("archive", *order).select("archive", "value"))
            with dropping_shuffle_files(spark):
                written.write.mode("append").partitionBy("archive").text(f"{folder}/archives", lineSep=_END)
        files = (spark.read.schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, archive BIGINT")
                 .format("binaryFile").load(f"{folder}/archives").select("archive", "path"))
        place = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum(F.col("length") + len(_END)).over(place), F.lit(0))
        (records.withColumn("start", start).join(files, "archive")
         .select("page_id", "url", "path", "start", "length", "digest", F.when(
             F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to")
         .write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _ranges(starts, lengths):
    """Groups of positions whose byte ranges are read at once: (first byte, bytes, positions)."""
    group, begin, end = [], 0, 0
    for i, (start, length) in enumerate(zip(starts, lengths)):
        if group and (start > end + GAP or start + length - begin > READ):
            yield begin, end - begin, group
            group = []
        if not group:
            begin = end = start
        group.append(i)
        end = max(end, start + length)
    if group:
        yield begin, end - begin, group


def _arrow_uri(path: str) -> str:
    """A path as Spark names it, for Arrow's file systems."""
    return re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", path))


def _parse(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's headers, the length its HTTP head gives, and its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def read_records(selection: DataFrame, tasks: int | None = None) -> DataFrame:
    """The records of the selected index rows, each checked against its digest.

    A revisit's ``payload`` is NULL; ``payload_bytes`` and
    ``payload_digest`` are those of the full payload.
    """
    def read(batches):
        from pyarrow import fs

        for batch in batches:
            batch = batch.sort_values(["path", "start"])
            for path, rows in batch.groupby("path", sort=False):
                system, name = fs.FileSystem.from_uri(_arrow_uri(path))
                starts, lengths = rows["start"].tolist(), rows["length"].tolist()
                with system.open_input_file(name) as file:
                    for begin, size, members in _ranges(starts, lengths):
                        data, out = file.read_at(size, begin), []
                        for i in members:
                            at = starts[i] - begin
                            headers, full, payload = _parse(data[at:at + lengths[i]])
                            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                            held = headers["WARC-Type"] == "response"
                            if held and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"{path} at {starts[i]}: the payload does not match its digest")
                            out.append((headers["WARC-Type"], payload if held else None, full, digest))
                        named = rows.iloc[members][["page_id", "url", "refers_to"]].reset_index(drop=True)
                        yield named.astype({"page_id": "Int64", "refers_to": "Int64"}).join(pd.DataFrame(
                            out, columns=["record_type", "payload", "payload_bytes", "payload_digest"]))

    tasks = tasks or int(selection.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return selection.repartitionByRange(tasks, "path", "start").mapInPandas(read, RECORD)
