"""Test downloads using fake sources that need no network access."""

import io
import sys
import time
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from meterworks.errors import MissingInputError
from meterworks.plans.etl import run_etl
from meterworks.plans.ingest import land_exports, download_extract
from meterworks.quality.repeats import compute_content_digests
from meterworks.rules import RowCountBounds
from meterworks.sources.exports import describe_files
from meterworks.sources.fetching import (
    FetchResponse,
    FetchPolicy,
    fetch_split,
    http_transport,
)
from meterworks.sources.remote import Download, with_row_limit
from tests.builders import (
    export_text,
    get_file_mtimes,
    record,
    collect_sorted_rows,
    table,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_RETRY_WAIT_POLICY = FetchPolicy(retry_wait_seconds=0)
REPORT_COLUMNS = ("file_id", "attempts", "status", "raw_row_count")


def make_scripted_transport(responses):
    """Build a transport that replays each URL's responses in order. Each is a list of chunks that may end in an error."""

    def iter_chunks(url):
        for step in responses[url].pop(0):
            if isinstance(step, int):
                raise HTTPError(url, step, "refused", None, None)
            if not isinstance(step, bytes):
                raise step
            yield step

    return lambda url, offset, policy: FetchResponse(iter_chunks(url))


def make_range_response(body, offset, chunk_bytes=3, version=None):
    return FetchResponse(
        (
            body[start : start + chunk_bytes]
            for start in range(offset, len(body), chunk_bytes)
        ),
        len(body),
        version,
    )


def increment_request_count(folder, url, offset):
    """Increment and return a split's request count, which is shared across tasks through a file."""
    with open(folder / f"{url}-{offset}", "ab") as counter_file:
        counter_file.write(b".")
        return counter_file.tell()


@pytest.mark.parametrize("chunk_bytes", [1, 3, 100])
def test_splits_of_any_size_yield_each_line_once_in_order(chunk_bytes):
    body = "\nhead\r\na\n\n\r\nsomewhat longer, é\nb\r\nlast".encode()
    for split_bytes in range(1, len(body) + 2):
        policy = FetchPolicy(piece_bytes=split_bytes)
        lines = {
            event["line_no"]: event["line_text"]
            for start in range(0, len(body), split_bytes)
            for batch in fetch_split(
                1,
                "url",
                start,
                policy,
                lambda url, offset, _: make_range_response(body, offset, chunk_bytes),
            )
            for event in batch.to_pylist()
            if not event["outcome"]
        }
        assert [lines[line_no] for line_no in sorted(lines)] == [
            "head",
            "a",
            "somewhat longer, é",
            "b",
            "last",
        ]


def test_large_file_lands_only_if_all_splits_succeed_with_same_version(spark, tmp_path):
    body = "".join(f"line {number}\n" for number in range(200))

    def transport(url, offset, policy):
        is_last_split = offset > 1_400
        is_retry = increment_request_count(tmp_path, url, offset) > 1
        if is_last_split and (url == "cut off" or url == "shaky" and not is_retry):
            raise ConnectionError
        return make_range_response(
            body.encode(),
            offset,
            version="new" if is_last_split and url == "replaced" else "old",
        )

    files_df = table(spark, file_id=[1, 2, 3], url=["shaky", "cut off", "replaced"])
    policy = FetchPolicy(retry_wait_seconds=0, piece_bytes=300)
    report_df = land_exports(
        files_df, f"{tmp_path}/landing", policy, transport=transport
    )
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
        (1, 2, "landed", 199),
        (2, 3, "gave_up", None),
        (3, 1, "unreadable", None),
    ]
    assert [file.read_text() for file in get_file_mtimes(tmp_path)] == [body]


def test_splits_share_retry_budget_and_each_failure_is_logged(spark, tmp_path):
    body = "".join(f"line {number}\n" for number in range(200)).encode()
    # For each URL, map offsets to the exception or HTTP status that fails their first request.
    errors = {
        "three": {
            299: TimeoutError(),
            599: TimeoutError(),
            899: ConnectionResetError("reset"),
        },
        "two": {0: ConnectionError(), 1_199: TimeoutError()},
        "busy": {299: TimeoutError(), 599: 503},
    }

    def transport(url, offset, policy):
        if increment_request_count(tmp_path, url, offset) == 1 and (
            error := errors[url].get(offset)
        ):
            raise (
                HTTPError(url, error, "busy", None, None)
                if isinstance(error, int)
                else error
            )
        return make_range_response(body, offset)

    policy = FetchPolicy(retry_wait_seconds=0, piece_bytes=300)
    download = Download(
        table(spark, file_id=[1, 2, 3], url=list(errors)), policy, transport
    )
    assert collect_sorted_rows(
        download.attempts,
        "url",
        "attempt",
        "outcome",
        "error",
        "http_status",
        "data_rows",
    ) == [
        ("busy", 1, "retried", "timeout", None, None),
        ("busy", 2, "refused", "http_error", 503, None),
        ("three", 1, "retried", "timeout", None, None),
        ("three", 2, "retried", "timeout", None, None),
        ("three", 3, "gave_up", "connection_error", None, None),
        ("two", 1, "retried", "connection_error", None, None),
        ("two", 2, "retried", "timeout", None, None),
        ("two", 3, "fetched", None, None, 199),
    ]
    assert collect_sorted_rows(download.files, "file_id", "message") == [
        (1, "connection_error: reset"),
        (2, None),
        (3, "http_error: HTTP Error 503: busy"),
    ]
    assert [
        file.name for file in sorted(tmp_path.iterdir()) if file.stat().st_size > 1
    ] == ["two-0", "two-1199"]


@pytest.mark.parametrize("small_table_bytes", [1 << 20, 0])
def test_split_headers_and_digests_match_whole_file_results(
    spark, tmp_path, small_table_bytes
):
    long_body = "".join(f"line {number}\n" for number in range(200))
    bodies = {
        "long": long_body,
        "shaky": long_body,
        "late": "\n" * 50 + "head\r\n\nrow",
        "twice": "h\na\nb\n",
        "empty": "",
    }

    def transport(url, offset, policy):
        is_first_request = increment_request_count(tmp_path, url, offset) == 1
        if url is None or url == "cut off" and offset:
            raise HTTPError(url, 404, "not found", None, None)
        if is_first_request and (url, offset) in [("shaky", 19), ("twice", 0)]:
            raise TimeoutError
        return make_range_response(bodies.get(url, long_body).encode(), offset)

    session = spark.newSession()
    session.conf.set("spark.meterworks.smallTableBytes", str(small_table_bytes))
    files_df = table(
        session,
        file_id=[1, 2, 3, 4, 5, 4, 6, 7, None],
        url=[*bodies, "twice", "cut off", None, "long"],
    )
    download = Download(
        files_df, FetchPolicy(retry_wait_seconds=0, piece_bytes=20), transport
    )
    include_all = F.lit(True)
    lines_df = download.lines(include_all)
    numbered_df = download.numbered_lines(include_all)
    assert collect_sorted_rows(
        numbered_df.where("file_id = 2"), "place", "line_text"
    ) == list(enumerate(long_body.splitlines(), start=1))
    assert collect_sorted_rows(
        numbered_df.where("file_id = 4"), "place", "line_text"
    ) == list(enumerate("hhaabb", start=1))
    assert collect_sorted_rows(
        compute_content_digests(numbered_df, place="place")
    ) == collect_sorted_rows(compute_content_digests(lines_df))
    expected_headers = [(1, ["line 0"]), (2, ["line 0"]), (3, ["head"]), (4, ["h"])]
    assert (
        collect_sorted_rows(download.headers.frame)
        == collect_sorted_rows(describe_files(lines_df), "file_id", "header")
        == expected_headers
    )


def test_only_transient_errors_are_retried_and_only_complete_files_land(
    spark, tmp_path
):
    complete_response = [b"\nhead\r", b"\nfir", b"st\n\n\xc3", b"\xa9nd"]
    responses = {
        "third time": [
            [b"head\nstale\n", TimeoutError],
            [ConnectionResetError],
            complete_response,
        ],
        "never": [
            [TimeoutError],
            [TimeoutError],
            [b"head\nstale\nstale\n", ConnectionError],
            complete_response,
        ],
        "busy": [[TimeoutError], [503], complete_response],
        "short": [[b"head\none\n"]],
        "empty": [[]],
        "binary": [[b"head\n\xff\xfe\nrest\n"]],
    }
    files_df = table(spark, file_id=list(range(6)), url=list(responses))
    report_df = land_exports(
        files_df,
        f"{tmp_path}/landing",
        NO_RETRY_WAIT_POLICY,
        RowCountBounds(2),
        make_scripted_transport(responses),
    )
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS, "path") == [
        (0, 3, "landed", 2, f"{tmp_path}/landing/file_id=0.csv"),
        (1, 3, "gave_up", None, None),
        (2, 2, "http_error", None, None),
        (3, 1, "too_few_rows", 1, None),
        (4, 1, "too_few_rows", 0, None),
        (5, 1, "unreadable", None, None),
    ]
    assert [file.read_text(encoding="utf-8") for file in get_file_mtimes(tmp_path)] == [
        "head\nfirst\nénd\n"
    ]


def test_retries_wait_for_configured_delay(spark, tmp_path):
    request_times = []

    def transport(url, offset, policy):
        request_times.append(time.monotonic())
        if len(request_times) == 1:
            raise TimeoutError
        return make_range_response(
            f"waited\n{request_times[1] - request_times[0]}\n".encode(), offset
        )

    extract_df = download_extract(
        spark,
        "api",
        f"{tmp_path}/out",
        1,
        FetchPolicy(retry_wait_seconds=0.3),
        transport,
    )
    assert float(extract_df.first().waited) >= 0.3


def test_etl_from_urls_stops_each_download_at_row_limit(spark, tmp_path):
    unreached_error_status = 500
    responses = {
        "long": [[export_text(*[record()] * 5).encode(), unreached_error_status]],
        "gone": [[404]],
    }
    report = run_etl(
        spark,
        list(responses),
        str(tmp_path),
        gate=RowCountBounds(3),
        row_cap=3,
        policy=NO_RETRY_WAIT_POLICY,
        transport=make_scripted_transport(responses),
    )
    assert report.rows_loaded["fact_trips"] == 3
    assert collect_sorted_rows(report.refused_files) == [(2, "gone", "http_error")]


def test_download_extract_sends_row_limit_and_overwrites_only_on_success(
    spark, tmp_path
):
    transport = make_scripted_transport(
        {
            "api?$limit=2": [[b"row_id\n1\n2\n"]],
            "api?$limit=1": [[b"row_id\n1\n"]],
            "api?$limit=3": [[404]],
        }
    )
    target = f"{tmp_path}/new/extract"
    assert collect_sorted_rows(
        download_extract(spark, "api", target, 2, NO_RETRY_WAIT_POLICY, transport)
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        download_extract(spark, "api", target, 1, NO_RETRY_WAIT_POLICY, transport)
    ) == [(1,)]
    with pytest.raises(MissingInputError, match="http_error"):
        download_extract(spark, "api", target, 3, NO_RETRY_WAIT_POLICY, transport)
    assert [file.read_text() for file in get_file_mtimes(tmp_path)] == ["row_id\n1\n"]


def test_with_row_limit_replaces_existing_limit():
    url = "https://fleet.example/rows.csv?note=re%20run&%24limit=5"
    assert (
        with_row_limit(url, 7)
        == "https://fleet.example/rows.csv?note=re%20run&$limit=7"
    )


@pytest.fixture
def ask_over_http(monkeypatch):
    """Provide a helper that mocks one request with a given status or error and returns the response and request headers."""
    requests = pytest.importorskip("requests")

    def send_request(outcome, offset=0, response_headers=()):
        request_headers = {}

        def fake_get(url, headers, stream, timeout):
            assert stream and timeout == (10, 60)
            request_headers.update(headers)
            if isinstance(outcome, str):
                raise getattr(requests, outcome)
            response = requests.Response()
            response.status_code, response.raw = outcome, io.BytesIO(b"head\n")
            response.headers.update(response_headers)
            return response

        monkeypatch.setattr(requests, "get", fake_get)
        policy = FetchPolicy(user_agent="loader", headers={"X-Fleet": "7"})
        return http_transport("https://fleet.example", offset, policy), request_headers

    return send_request


@pytest.mark.parametrize(
    ("outcome", "fault"),
    [
        (503, HTTPError),
        ("TooManyRedirects", HTTPError),
        ("ConnectTimeout", TimeoutError),
        ("ConnectionError", ConnectionError),
    ],
)
def test_http_errors_are_classified_as_transient_or_permanent(
    ask_over_http, outcome, fault
):
    with pytest.raises(fault):
        ask_over_http(outcome)


def test_every_request_includes_configured_headers(ask_over_http):
    for status, offset in ((200, 0), (206, 7)):
        assert (
            ask_over_http(status, offset)[1].items()
            >= {"User-Agent": "loader", "X-Fleet": "7"}.items()
        )


def test_http_files_are_split_only_if_byte_ranges_are_supported(ask_over_http):
    range_headers = {"Accept-Ranges": "bytes", "Content-Length": "5", "ETag": "first"}
    response, _ = ask_over_http(200, response_headers=range_headers)
    assert (list(response.chunks), response.size, response.version) == (
        [b"head\n"],
        5,
        "first",
    )
    assert ask_over_http(200, response_headers={"Content-Length": "5"})[0].size is None
    assert (
        ask_over_http(
            200, response_headers={**range_headers, "Content-Encoding": "gzip"}
        )[0].size
        is None
    )

    response, request_headers = ask_over_http(
        206, offset=7, response_headers=range_headers
    )
    assert (response.size, request_headers["Range"]) == (12, "bytes=7-")
    with pytest.raises(HTTPError):
        ask_over_http(200, offset=7, response_headers=range_headers)
