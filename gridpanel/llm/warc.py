"""Write pages to WARC 1.1 archives with deduplicated payloads, and read them back through the capture index.

The folder must be accessible to every executor, on a file system that Arrow supports: a mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.batches import SLICE_BYTES, Batches
from gridpanel.llm.capture_index import (
    LINES_PER_BLOCK,
    escape_url,
    find_captures,
    write_index,
)
from gridpanel.llm.members import MemberReader, MemberWriter, SharedFolder
from gridpanel.operators.joins import attach, broadcast_if_small
from gridpanel.storage.files import FileSystemClient
from gridpanel.storage.workspace import measure

FILE_BYTES = 1_000_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records that start in the same file region of this size are read by the same task.
_REGION_BYTES = 1 << 20
_BLANK_LINE = b"\r\n\r\n"
_CAPTURE_SCHEMA = "url string, record_type string, digest string, file string, offset long, length long"


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 of binary content in upper-case Base32, the digest format used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def target_uri(url: Column, page_id: Column) -> Column:
    """Return a page's WARC target URI: its escaped URL, or ``urn:page:<page_id>`` if the URL is null or empty."""
    return F.coalesce(
        F.nullif(escape_url(url), F.lit("")),
        F.concat_ws("", F.lit("urn:page:"), page_id),
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = LINES_PER_BLOCK,
    gzip_level: int = 3,
) -> None:
    """Write and index one record per row of ``page_id``, ``url`` and ``html``. ``folder`` must not already exist.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets a response record and
    the rest get revisit records. Null html becomes an empty payload, and large payloads are not truncated. For null
    URLs, see ``target_uri``. Null ids sort last. Duplicate rows are all written, with the same record type. Empty
    input produces an empty archive, and other columns are ignored. Payloads are shuffled only if the table of
    duplicated digests is too large to broadcast.
    """
    if FileSystemClient(pages.sparkSession, folder).exists(folder):
        raise FileExistsError(f"{folder} already exists.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id",
        target_uri(F.col("url"), F.col("page_id")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    records = _build_records(_with_originals(payloads, min_revisit_bytes), date)
    warc_dir = SharedFolder.of(pages.sparkSession, folder)
    written, stats = measure(
        records.mapInArrow(
            lambda batches: _write_files(
                batches, warc_dir, date, file_bytes, gzip_level
            ),
            _CAPTURE_SCHEMA,
        )
    )
    location = F.struct("file", "offset", "length")
    responses = (
        written.where("record_type = 'response'")
        .groupBy("digest")
        .agg(F.min(location).alias("holder"))
    )
    payload_location = F.when(F.col("record_type") == "response", location).otherwise(
        F.col("holder")
    )
    captures = attach(written, responses, ["digest"]).withColumns(
        {
            f"payload_{field}": payload_location[field]
            for field in ("file", "offset", "length")
        }
    )
    write_index(captures, stats["rows"], f"{folder}/index", block_lines)


def read_archive(urls: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Fetch the records that ``find_captures`` matches for each ``url``, using range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page id for a revisit), all WARC
    ``headers`` and the ``payload``. A revisit's payload is read from the response record it refers to.
    """
    captures = find_captures(urls, f"{folder}/index", match).drop(
        "key", "url", "record_type", "digest"
    )
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = captures.repartition(
        num_partitions, "file", F.floor(F.col("offset") / _REGION_BYTES)
    )
    warc_dir = SharedFolder.of(urls.sparkSession, folder)
    records = partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        lambda batches: _read_records(batches, warc_dir),
        "head string, holder_head string, payload binary",
    )
    headers, response_headers = (
        F.str_to_map(column, F.lit("\r\n"), F.lit(": "))
        for column in ("head", "holder_head")
    )
    return records.select(
        headers.alias("headers"), response_headers.alias("holder"), "payload"
    ).selectExpr(
        "cast(headers['Page-ID'] AS long) AS page_id",
        "headers['WARC-Target-URI'] AS url",
        "headers['WARC-Type'] AS record_type",
        "cast(holder['Page-ID'] AS long) AS refers_to",
        "headers",
        "payload",
    )


def _with_originals(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page that each row duplicates, or null if none."""
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "url")
    groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        groups.agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    # Count a long URL as several rows so the row limit also bounds the broadcast size in bytes.
    originals, stats = measure(
        duplicates, weight=F.sum(2 + F.floor(F.octet_length("original.url") / 64))
    )
    joined = attach(
        payloads, broadcast_if_small(originals, stats["weight"] or 0), ["digest"]
    )
    return joined.withColumn(
        "original", F.expr("IF(original.page_id <=> page_id, NULL, original)")
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    md5_hex = F.md5(F.concat_ws(" ", page_id_col, url_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    """Serialize each page to a binary WARC ``record``. Revisits include the HTTP header but omit the payload."""
    is_revisit = F.col("original").isNotNull()
    record_type = F.when(is_revisit, "revisit").otherwise("response")
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")
    record = F.concat(headers, body, F.lit(_BLANK_LINE))
    return pages.select(
        "url", record_type.alias("record_type"), "digest", record.alias("record")
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    body = "software: gridpanel\r\nformat: WARC File Format 1.1\r\n"
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Filename: {filename}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(body)}\r\n\r\n"
        f"{body}\r\n\r\n"
    ).encode()


def _write_files(
    batches: Batches, folder: SharedFolder, date: str, file_bytes: int, gzip_level: int
) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.columns))

    def write_records() -> Iterator[dict]:
        for first_row in rows:
            with MemberWriter(folder, ".warc.gz", gzip_level) as writer:
                writer.append(_build_warcinfo_record(writer.name, date))
                for url, record_type, digest, record in chain([first_row], rows):
                    offset, length = writer.append(record.as_py())
                    metadata = {
                        "url": url.as_py(),
                        "record_type": record_type.as_py(),
                        "digest": digest.as_py(),
                    }
                    yield metadata | {
                        "file": writer.name,
                        "offset": offset,
                        "length": length,
                    }
                    if writer.size >= file_bytes:
                        break

    return (
        pa.RecordBatch.from_pylist(captures)
        for captures in batched(write_records(), 10_000)
    )


def _read_records(batches: Batches, folder: SharedFolder) -> Batches:
    schema = pa.schema(
        {"head": pa.string(), "holder_head": pa.string(), "payload": pa.binary()}
    )
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=4)
        def read_record(filename: str, offset: int, length: int) -> tuple[str, bytes]:
            header, _, payload = (
                reader.read(filename, offset, length)
                .removesuffix(_BLANK_LINE)
                .split(_BLANK_LINE, 2)
            )
            return header.decode().partition("\r\n")[2], payload

        rows, buffered_bytes = [], 0
        for capture in chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        ):
            location, payload_location = capture[:3], capture[3:]
            response_header, payload = read_record(*payload_location)
            rows.append(
                (
                    read_record(*location)[0],
                    None if location == payload_location else response_header,
                    payload,
                )
            )
            buffered_bytes += len(response_header) + len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)
