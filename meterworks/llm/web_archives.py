"""Read and write pages as WARC 1.1 archives.

Each record is a separate gzip member, so it can be fetched by its offset in the index. Duplicate payloads
are stored as ``revisit`` records that reference the original. The extension fields ``WARC-Page-ID`` and
``WARC-Refers-To-Page-ID`` hold the page ids.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import UnreadableInputError
from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm import files
from meterworks.llm.batches import chunks, batch_to_columns
from meterworks.llm.capture_index import add_capture_history, merge_index
from meterworks.llm.frames import (
    materialize_and_release_shuffles,
    text_bytes,
    text_or_empty,
)
from meterworks.operators.lookup import join_lookup, get_shuffle_partitions
from meterworks.scratch import new_scratch_path
from meterworks.sources.tables import read_table

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_IDENTITY_COLUMNS = ["page_id", "date", "url", "record_id"]
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, captured_at string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, file string, offset bigint, length bigint"
)

RECORD_TYPES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 100 AND page_id > original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM compared
"""


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> int:
    """Write one record per row to a new directory without repartitioning the pages, and return the archive count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is the response
    and the rest are revisits. Null ids sort last, and ties are broken by time and URL; identical rows produce
    identical records. Null HTML and null URLs are treated as empty, and line breaks in URLs are
    percent-encoded. ``captured_at`` is a timestamp and defaults to ``UNKNOWN_TIME``. Pages larger than
    ``archive_bytes`` are not split. Extra columns are ignored, and empty input produces an empty manifest.
    """
    folder = files.prepare_output_dir(pages_df.sparkSession, path)
    prepared_df = _prepare_pages(
        pages_df, F.lit(None) if captured_at is None else captured_at
    )
    original = F.min(F.struct(F.col("page_id").isNull(), *_IDENTITY_COLUMNS))
    originals_df = (
        prepared_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            *(original[name].alias(f"original_{name}") for name in _IDENTITY_COLUMNS),
        )
        .where("copies > 1")
    )
    records_df = join_lookup(
        prepared_df,
        materialize_and_release_shuffles(originals_df),
        ["digest"],
        "left",
        spread_by="record_id",
    ).select(_record())
    write = partial(_write_files, folder=folder, archive_bytes=archive_bytes)
    return files.write_manifest(
        map_batches(records_df, write, "file string, n_records bigint, n_bytes bigint"),
        path,
    )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Return one capture per response or revisit, with its file location. Revisits have a size but no payload.

    Files are listed from the manifest; pass a glob ``pattern`` to read another crawler's archives. Every
    response's digest is recomputed, and a corrupt or truncated archive raises an error.
    """
    folder = folders.get_qualified_uri(spark, path)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for captures in _read_archive(
                folder, archive["file"], archive.get("n_bytes")
            ):
                yield {
                    name: [capture[name] for capture in captures]
                    for name in captures[0]
                }

    if pattern is None:
        files_df = files.spread(files.read_manifest(spark, path))
    else:
        files_df = folders.glob_paths_df(
            spark, path, pattern.split("/"), get_shuffle_partitions(spark)
        ).toDF("file")
    return map_batches(
        files_df,
        read_partition,
        f"{_CAPTURE_SCHEMA}, payload binary" if with_payloads else _CAPTURE_SCHEMA,
    )


def _read_archive(
    folder: str, name: str, expected_size: int | None
) -> Iterator[list[dict[str, object]]]:
    captures, buffered_bytes = [], 0
    with files.open_file(folder, name) as file:
        if expected_size not in (None, file.size()):
            raise UnreadableInputError(f"{name} has changed in size")
        for offset, length, record in _members(
            pa.BufferedInputStream(file, _BATCH_BYTES)
        ):
            if capture := parse_record(record):
                captures.append(
                    capture | {"file": name, "offset": offset, "length": length}
                )
                buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield captures
                captures, buffered_bytes = [], 0
    if captures:
        yield captures


def fetch_payloads(captures_df: DataFrame, path: str) -> DataFrame:
    """Add ``payload`` to index rows, reading only the referenced records. The payload is null for revisits."""
    folder = folders.get_qualified_uri(captures_df.sparkSession, path)

    def fetch_payload(file: str, offset: int, length: int) -> bytes | None:
        with files.open_file(folder, file) as archive:
            return parse_record(
                zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
            )["payload"]

    def fetch_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            locations = chunk.select(["file", "offset", "length"]).to_pylist()
            yield batch_to_columns(chunk) | {
                "payload": [fetch_payload(**location) for location in locations]
            }

    index_df = captures_df.drop("payload")
    return map_batches(
        index_df,
        fetch_partition,
        f"{index_df.schema.toNullable().toDDL()}, payload binary",
    )


def parse_record(record: bytes) -> dict[str, object] | None:
    """Parse an uncompressed response or revisit record into a capture. Return ``None`` for other record types."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    if body[int(fields["content-length"]) :] != _BLANK_LINE:
        raise UnreadableInputError("a gzip member holds more or less than one record")
    if fields["warc-type"] not in (RESPONSE, REVISIT):
        return None
    http_header, _, payload = body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    is_response = fields["warc-type"] == RESPONSE
    digest = _verify_digest(
        fields.get("warc-payload-digest", "sha256:"), payload if is_response else None
    )

    def get_int_field(name: str, headers: dict[str, str] = fields) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_field("warc-page-id"),
        "url": fields["warc-target-uri"],
        "captured_at": fields["warc-date"],
        "record_type": fields["warc-type"],
        "payload_bytes": (
            len(payload)
            if is_response
            else get_int_field("content-length", _fields(http_header))
        ),
        "payload_digest": digest,
        "refers_to": get_int_field("warc-refers-to-page-id"),
        "payload": payload if is_response else None,
    }


def _verify_digest(digest_field: str, payload: bytes | None) -> str | None:
    """Verify any payload against a field such as ``sha256:<hex>`` or ``sha1:<base32>``, and return the hex digest."""
    algorithm, _, value = digest_field.partition(":")
    actual = hashlib.new(algorithm, payload or b"").hexdigest()
    expected = (
        value.lower()
        if len(value) == len(actual)
        else base64.b32decode(value, casefold=True).hex()
    )
    if payload is None:
        return expected or None
    if expected not in ("", actual):
        raise UnreadableInputError(f"a payload does not have its digest {digest_field}")
    return actual


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(": ")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value for name, _, value in lines}


def _prepare_pages(pages_df: DataFrame, captured_at: Column) -> DataFrame:
    url = F.make_valid_utf8(text_or_empty("url"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    epoch_seconds = F.unix_seconds(captured_at.cast("timestamp"))
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = F.coalesce(
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")),
        F.lit(UNKNOWN_TIME),
    )
    # Use a name-based UUID so that record ids are deterministic across task retries.
    name_hash = F.md5(F.concat_ws(" ", "page_id", "date", "url", "digest"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        pages_df.select(F.col("page_id").cast("bigint"), url, date, text_bytes("html"))
        .toDF("page_id", "url", "date", "payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record() -> Column:
    is_revisit = F.col("original_record_id") != F.col("record_id")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    block = F.concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original_date")),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, F.col("original_page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return F.concat(
        _build_header("WARC/1.1", warc_fields), block, F.lit(_BLANK_LINE)
    ).alias("record")


def _write_files(
    batches: Batches, folder: str, archive_bytes: int
) -> Iterator[Columns]:
    records = (
        record
        for chunk in chunks(batches, "record")
        for record in chunk["record"].to_pylist()
    )
    for first_record, name in zip(
        records, files.generate_unique_file_names(".warc.gz")
    ):
        n_records = n_bytes = 0
        with files.create(folder, name) as file:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(
                    zlib.compress(record, 3, _GZIP_WBITS)
                )
                if n_bytes >= archive_bytes:
                    break
        yield {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise UnreadableInputError("an archive ends within a record")
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, build a sorted index from the archives, and return the capture history of each URL."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    history_df = add_capture_history(merge_index(read_archives(spark, path)))
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return history_df.select(
        *record_cols, "url_key", "captured_at", "capture_no", "changed"
    )
