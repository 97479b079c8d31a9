"""Test WARC archives against a sequential reader and index lookups against a full URL scan. Pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridpanel.llm.capture_index import find_captures, url_key
from gridpanel.llm.queries import archived_pages
from gridpanel.llm.query_sql import ARCHIVED_PAGES_SQL
from gridpanel.llm.warc import read_archive, write_archive
from gridpanel.storage.workspace import create_small_df
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import run_sql

HOSTS = ["example.org", "blog.example.org", "example.org:8080", "examples.org"]
PAGES = [
    (i, f"http://{HOSTS[i % 4]}/p/{i}", f"<p>Pagé {i % 150}\r\n\r\n")
    for i in range(200)
]
PAGES += [(i, "http://hot.example.net/", "tiny") for i in range(200, 300)]


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def create_urls_df(spark, *urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def read_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                records.append((headers, file.read(int(headers["Content-Length"]))))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "first one"
    write_archive(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        min_revisit_bytes=5,
        file_bytes=5_000,
        block_lines=4,
    )
    return archive_dir


def test_archived_pages_matches_reference_sql(spark, odd_corpus):
    assert_same_table(
        archived_pages(spark, odd_corpus), run_sql(ARCHIVED_PAGES_SQL, odd_corpus)
    )


def test_pages_round_trip_byte_for_byte(spark, archive):
    records_df = read_archive(create_pages_df(spark, PAGES), str(archive))
    assert (
        collect_sorted_rows(records_df.selectExpr("page_id", "url", "string(payload)"))
        == PAGES
    )


def test_files_are_valid_warc_and_revisits_reference_original_response(archive):
    records = read_warc_records(archive)
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records)
    assert (type_counts["response"], type_counts["revisit"]) == (
        250,
        50,
    ) and type_counts["warcinfo"] > 8
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    for headers, block in records:
        if headers["WARC-Type"] != "warcinfo":
            payload = blocks_by_id.get(headers.get("WARC-Refers-To"), block).partition(
                b"\r\n\r\n"
            )[2]
            assert payload == PAGES[int(headers["Page-ID"])][2].encode()
            assert (
                headers["WARC-Payload-Digest"]
                == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            )


@pytest.mark.parametrize(
    ("url", "match", "wanted"),
    [
        ("https://WWW.example.org:443/p/4#top", "exact", [4]),
        ("http://hot.example.net", "exact", range(200, 300)),
        ("example.org/p/1", "prefix", [12, 16, *range(100, 200, 4)]),
        ("example.org", "domain", [i for i in range(200) if i % 4 != 3]),
        ("http://a.aaa/", "exact", []),
        ("http://z.zzz/", "domain", []),
    ],
)
def test_lookups_find_all_captures_across_blocks_and_part_files(
    spark, archive, url, match, wanted
):
    captures_df = find_captures(
        create_urls_df(spark, url, url, None), str(archive / "index"), match
    )
    assert collect_sorted_rows(captures_df, "url") == sorted(
        (PAGES[page_id][1],) for page_id in wanted
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@www2.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://blog.example.org.:8080": "org,example,blog:8080)/",
        " example.org/a b? ": "org,example)/a%20b",
    }
    assert (
        dict(
            create_urls_df(spark, *expected_keys)
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected_keys
    )


def test_lookup_reads_only_its_byte_range_and_raises_on_corruption(spark, tmp_path):
    archive_dir, (_, intact_url, _), (_, corrupt_url, _) = (
        tmp_path / "archive",
        PAGES[0],
        PAGES[1],
    )
    write_archive(create_pages_df(spark, PAGES[:4]).coalesce(1), str(archive_dir))
    capture = find_captures(
        create_urls_df(spark, intact_url), str(archive_dir / "index")
    ).first()
    content = (archive_dir / capture.file).read_bytes()
    record_bytes = content[capture.offset : capture.offset + capture.length]
    (archive_dir / capture.file).write_bytes(
        (bytes(capture.offset) + record_bytes).ljust(len(content))
    )
    assert collect_sorted_rows(
        read_archive(create_urls_df(spark, intact_url), str(archive_dir)), "page_id"
    ) == [(0,)]
    with pytest.raises(PySparkException, match="decompressing"):
        read_archive(create_urls_df(spark, corrupt_url), str(archive_dir)).collect()
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, PAGES), str(archive_dir))


def test_task_retry_does_not_duplicate_pages(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Lost")

    pages_df = create_pages_df(spark, PAGES)
    write_archive(
        pages_df.coalesce(2).mapInArrow(fail_first_attempt, pages_df.schema),
        str(tmp_path / "archive"),
    )
    assert collect_sorted_rows(
        read_archive(pages_df, str(tmp_path / "archive")), "page_id"
    ) == [(i,) for i in range(300)]
