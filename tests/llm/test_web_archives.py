import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from meterworks.llm.capture_index import (
    INDEX_ORDER,
    add_capture_history,
    loser_tree_merge,
    merge_index,
    url_key,
)
from meterworks.llm.web_archives import (
    RECORD_TYPES_SQL,
    archive_pages,
    fetch_payloads,
    read_archives,
    write_archives,
)
from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql, run_sql_on
from tests.llm.corpora import pages, prose

RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic test data, including a payload and a URL that mimic WARC record headers.
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "é" * 50),
    (3, "http://b.example/", "é" * 50),
    (3, "http://b.example/", "é" * 50),
    (9, None, "é" * 50),
    (1, "http://c.example/", "x" * 99),
    (2, "http://c.example/", "x" * 99),
    (6, "", None),
    (7, "http://d.example/\r\nWARC-Type: revisit", ""),
    (None, "no scheme", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (8, "http://e.example/é", prose(0, 200_000) * 4),
]


@given(st.lists(st.lists(st.integers(0, 20), max_size=12).map(sorted), max_size=11))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_stored_pages_match_reference_sql(spark, small_data):
    assert_same_rows(
        archive_pages(spark, small_data).select(RECORD_COLUMNS).toArrow(),
        run_sql(small_data, RECORD_TYPES_SQL),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages_df = pages(spark, EDGE_CASE_PAGES)
    write_archives(pages_df, str(tmp_path))
    index_df = merge_index(read_archives(spark, str(tmp_path)))
    assert_same_rows(
        index_df.select(RECORD_COLUMNS).toArrow(),
        run_sql_on(RECORD_TYPES_SQL, pages=pages_df),
    )

    expected = {
        (page_id, None if page_id in (5, 9) else (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES
    }
    for captures_df in (
        read_archives(spark, str(tmp_path), with_payloads=True),
        fetch_payloads(index_df, str(tmp_path)),
    ):
        assert set(collect_sorted_rows(captures_df, "page_id", "payload")) == expected


def test_archives_are_standard_warc_and_truncation_is_detected(spark, tmp_path):
    write_archives(pages(spark, EDGE_CASE_PAGES[:2]).coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    records = []
    with gzip.open(archive) as stream:
        while stream.readline() == b"WARC/1.1\r\n":
            fields = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            records.append(
                (
                    fields,
                    stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")[
                        2
                    ],
                )
            )
            assert stream.read(4) == b"\r\n\r\n"
    (response, response_payload), (revisit, revisit_payload) = sorted(
        records, key=lambda record: record[0]["WARC-Type"]
    )
    assert (response_payload, revisit_payload) == (("é" * 50).encode(), b"")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(response_payload).hexdigest()}"
    )

    # Truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="changed in size"):
        read_archives(spark, str(tmp_path)).collect()


def test_index_is_globally_sorted_and_hot_url_history_spans_partitions(spark, tmp_path):
    def make_url(page_id):
        return (
            f"http://site{page_id % 37}.example/"
            if page_id % 2
            else "https://www.hot.example/"
        )

    pages_df = pages(
        spark,
        [
            (page_id, make_url(page_id), f"version {page_id // 200}")
            for page_id in range(1_000)
        ],
    )
    # Higher page IDs get earlier capture timestamps.
    assert (
        write_archives(
            pages_df,
            str(tmp_path),
            F.timestamp_seconds(10**9 - F.col("page_id")),
            archive_bytes=20_000,
        )
        > 9
    )
    index_pdf = add_capture_history(
        merge_index(read_archives(spark, str(tmp_path)), rows_per_part=100)
    ).toPandas()
    index_pdf = index_pdf.sort_values(["index_part", "index_line"])
    sort_keys = list(index_pdf[INDEX_ORDER].itertuples(index=False))
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 1_000

    hot_url_pdf = index_pdf[index_pdf.url_key == "example,hot)/"]
    assert (
        hot_url_pdf.index_part.nunique() > 3
        and hot_url_pdf.captured_at.iloc[-1] == "2001-09-09T01:46:40Z"
    )
    assert list(hot_url_pdf.page_id) == list(range(998, -1, -2)) and list(
        hot_url_pdf.capture_no
    ) == list(range(1, 501))
    assert list(hot_url_pdf.page_id[hot_url_pdf.changed]) == [998, 798, 598, 398, 198]


def test_reads_third_party_archive_by_glob_pattern(spark, tmp_path):
    def make_record(record_type, block, *fields):
        header = [
            "WARC/1.0",
            f"WARC-Type: {record_type}",
            "WARC-Date: 2020-01-01T00:00:00Z",
            *fields,
        ]
        return gzip.compress(
            "\r\n".join(
                [*header, f"Content-Length: {len(block)}", "", block, "", ""]
            ).encode()
        )

    digest = hashlib.sha1(b"hello")
    header_fields = [
        "WARC-Target-URI: http://a.example/",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}",
    ]
    # Synthetic test data.
    records = [
        make_record("warcinfo", "software: other"),
        make_record("request", "GET / HTTP/1.1\r\n\r\n", header_fields[0]),
        make_record("response", "HTTP/1.1 200 OK\r\n\r\nhello", *header_fields),
        make_record("revisit", "", *header_fields),
    ]
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "crawl.warc.gz").write_bytes(b"".join(records))
    captures_df = read_archives(spark, str(tmp_path), pattern="*/*.warc.gz")
    assert collect_sorted_rows(captures_df, *RECORD_COLUMNS) == [
        (None, None, digest.hexdigest(), "revisit", None),
        (None, 5, digest.hexdigest(), "response", None),
    ]


def test_url_key_canonicalizes_urls(spark):
    urls = ["https://www.Example.com:443/a?y=2&x=1#z", "http://me@b.example:81", ""]
    keys = table(spark, url=urls).select(url_key(F.col("url"))).collect()
    assert [key for key, in keys] == ["com,example)/a?x=1&y=2", "example,b:81)/", ")/"]


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert (
        add_capture_history(merge_index(read_archives(spark, str(tmp_path)))).collect()
        == []
    )
