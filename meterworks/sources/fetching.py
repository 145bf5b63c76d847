"""Fetch a single split of a file, retrying on transient errors.

A *transport* is a callable ``(url, offset, policy)`` that returns a :class:`FetchResponse` streaming the file
from that byte offset. It raises ``TimeoutError`` or ``ConnectionError`` for retryable errors and ``HTTPError``
for non-retryable ones, either immediately or while its chunks are being read.
"""

import sys
import time
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import chain
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from meterworks import __version__

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED = "fetched"
HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"
TIMEOUT, CONNECTION_ERROR = PASSING_FAULTS = ("timeout", "connection_error")

# Each request emits one event per line, followed by an end event. Only the end event has an outcome.
EVENT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "start": pa.int64(),
        "attempt": pa.int32(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "outcome": pa.string(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "message": pa.string(),
        "lines": pa.int64(),
        "size": pa.int64(),
        "version": pa.string(),
    }
)

_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class FetchPolicy:
    """Request and retry settings. ``attempts`` is per file, and ``row_cap`` limits the data rows per download."""

    attempts: int = 3
    retry_wait_seconds: float = 5.0
    connect_timeout_seconds: float = 10.0
    read_timeout_seconds: float = 60.0
    piece_bytes: int = 256 << 20
    row_cap: int | None = None
    user_agent: str = f"meterworks/{__version__}"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def request_headers(self) -> dict[str, str]:
        return {"User-Agent": self.user_agent, **self.headers}


@dataclass(frozen=True)
class FetchResponse:
    """A streamed response. ``size`` is the total file size, set only if the source supports range requests."""

    chunks: Generator[bytes, None, None]
    size: int | None = None
    version: str | None = None


DEFAULT_POLICY = FetchPolicy()

Transport = Callable[[str, int, FetchPolicy], FetchResponse]


def http_transport(url: str, offset: int, policy: FetchPolicy) -> FetchResponse:
    """Stream a URL over HTTP or HTTPS. Requires the ``requests`` package on the executors."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "downloading over HTTP needs the 'requests' package"
        ) from error

    @contextmanager
    def translate_errors() -> Iterator[None]:
        try:
            yield
        except requests.Timeout as error:
            raise TimeoutError(str(error)) from error
        except (
            requests.ConnectionError,
            requests.exceptions.ChunkedEncodingError,
        ) as error:
            # A timeout while reading the response body is wrapped in a connection error.
            raise (TimeoutError if "Read timed out" in str(error) else ConnectionError)(
                str(error)
            ) from error
        except requests.RequestException as error:
            raise HTTPError(url, None, str(error), None, None) from error

    timeouts = (policy.connect_timeout_seconds, policy.read_timeout_seconds)
    range_headers = (
        {"Range": f"bytes={offset}-", "Accept-Encoding": "identity"} if offset else {}
    )
    with translate_errors():
        response = requests.get(
            url,
            headers=policy.request_headers() | range_headers,
            stream=True,
            timeout=timeouts,
        )
    if response.status_code != (206 if offset else 200):
        response.close()
        raise HTTPError(url, response.status_code, response.reason, None, None)

    def iter_chunks() -> Generator[bytes, None, None]:
        with response, translate_errors():
            yield from response.iter_content(_CHUNK_BYTES)

    headers = response.headers
    supports_ranges = (
        offset or headers.get("Accept-Ranges") == "bytes"
    ) and "Content-Encoding" not in headers
    size = (
        offset + int(headers["Content-Length"])
        if supports_ranges and "Content-Length" in headers
        else None
    )
    return FetchResponse(iter_chunks(), size, headers.get("ETag"))


def fetch_split(
    file_id: int, url: str, start: int, policy: FetchPolicy, transport: Transport
) -> Iterator[pa.RecordBatch]:
    """Yield events for the non-empty lines that begin in the split at byte offset ``start``.

    Lines are emitted as they arrive, so memory use is constant and the output includes lines from failed
    attempts. If the source does not support range requests, or ``row_cap`` is set, there is only one split.
    """
    max_lines = sys.maxsize if policy.row_cap is None else policy.row_cap + 1
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.retry_wait_seconds)
        request_key = {"file_id": file_id, "start": start, "attempt": attempt}
        try:
            response, line_count = transport(url, max(start - 1, 0), policy), 0
            size = response.size if policy.row_cap is None else None
            with closing(response.chunks) as chunks:
                for lines in _iter_complete_lines(
                    _trim_to_split(chunks, start, start + policy.piece_bytes)
                    if size
                    else chunks
                ):
                    decoded = [
                        line.decode() for line in lines[: max_lines - line_count]
                    ]
                    line_nos = start + line_count + np.arange(len(decoded))
                    yield _build_event_batch(
                        len(decoded), request_key, line_no=line_nos, line_text=decoded
                    )
                    line_count += len(decoded)
                    if line_count == max_lines:
                        break
            end_event = {
                "outcome": FETCHED,
                "lines": line_count,
                "size": size,
                "version": response.version,
            }
        except HTTPError as error:
            end_event = _failure(HTTP_ERROR, error) | {"http_status": error.code}
        except UnicodeDecodeError as error:
            end_event = _failure(UNREADABLE, error)
        except TimeoutError as error:
            end_event = _failure(TIMEOUT, error)
        except ConnectionError as error:
            end_event = _failure(CONNECTION_ERROR, error)
        yield _build_event_batch(1, request_key | end_event | {"url": url})
        if end_event["outcome"] not in PASSING_FAULTS:
            return


def _failure(outcome: str, error: Exception) -> dict[str, object]:
    return {
        "outcome": outcome,
        "message": f"{outcome}: {str(error) or type(error).__name__}",
    }


def _trim_to_split(chunks: Iterable[bytes], start: int, end: int) -> Iterator[bytes]:
    """Trim chunks to lines starting in ``[start, end)``. Input begins a byte early to detect a line at ``start``."""
    position = max(start - 1, 0)
    has_started = start == 0
    for chunk in chunks:
        end_index = chunk.find(b"\n", max(end - 1 - position, 0))
        trimmed = chunk if end_index < 0 else chunk[: end_index + 1]
        if not has_started:
            _, newline, trimmed = trimmed.partition(b"\n")
            has_started = bool(newline)
        yield trimmed
        if end_index >= 0:
            return
        position += len(chunk)


def _iter_complete_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield the non-empty lines completed by each chunk, without line endings."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (
            (partial_line + chunk).replace(b"\r\n", b"\n").split(b"\n")
        )
        if lines := list(filter(None, lines)):
            yield lines


def _build_event_batch(
    num_rows: int, constants: dict[str, object], **arrays: Iterable
) -> pa.RecordBatch:
    columns = {
        col.name: pa.repeat(pa.scalar(constants.get(col.name), col.type), num_rows)
        for col in EVENT_SCHEMA
    }
    return pa.record_batch(columns | arrays, schema=EVENT_SCHEMA)
