"""A content-addressed archive of WARC records.

An archive is a store with two tables. `payloads` holds deduplicated payloads, keyed by SHA-256
digest. `headers` holds the raw header bytes and the payload digest of each record. Joining the two
reconstructs every record byte for byte. To mitigate skew from heavily duplicated payloads, records
are salted on write (the `lane` column), and the join replicates each payload per salt bucket.

Records are ingested from a table of pages or from WARC files, and can be exported as WARC files.
"""

import gzip
import io
import itertools
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    lpad,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from landfall.llm.frames import lean_settings, stage, with_duplicate_key_totals
from landfall.sources.store import Store

CRLF = "\r\n"
RECORD_END = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Target number of records per salt bucket, and the maximum number of buckets per payload.
LANE_RECORDS = 64
MAX_LANES = 2**14

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PAGE_URN = "urn:x-page:"
_RECORDS_PER_BATCH = 64


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest encoded as RFC 4648 base32, the format used in WARC headers."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        chunks = (substring(hex_digest, start, 10) for start in range(1, 40, 10))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    return translate(
        transform(array(sha1(payload)), hex_to_base32hex)[0], *_BASE32_DIGITS
    )


def header_field(name: str) -> Column:
    """Extract a field's value from the WARC section of `headers`, or null if missing or empty."""
    pattern = rf"(?i)\A(?:[^\r\n]+\r\n)+?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(col("headers").cast("string"), pattern, 1), lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `archive_pages`."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def _content_hash(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _format_field(name: str, value: Column | str) -> Column:
    return concat(lit(f"{name}: "), lit(value).cast("string"))


def _format_headers(first_line: str, *fields: Column) -> Column:
    """Build a header block, omitting fields with null values."""
    return concat(concat_ws(CRLF, lit(first_line), *fields), lit(RECORD_END))


def _record_id(page_col: str) -> Column:
    return format_string(
        f"<{_PAGE_URN}%d:%016x>", f"{page_col}.page_id", f"{page_col}.fingerprint"
    )


def _lane_count(record_count: Column) -> Column:
    return least(ceil(coalesce(record_count, lit(1)) / LANE_RECORDS), lit(MAX_LANES))


def _write_archive(
    headers: DataFrame, payloads: DataFrame, location: str | None
) -> Store:
    """Write the `headers` and `payloads` tables from inputs with one row per record.

    The `members` column of `headers` counts the records that share a payload. Payloads are
    deduplicated on their bytes as well as their digest, so hash collisions are detected.
    """
    store = Store(headers.sparkSession, location)
    hashed_df = payloads.select(_content_hash("payload").alias("address"), "payload")
    deduped_df = hashed_df.groupBy("address", "payload").agg(
        _lane_count(count("*")).alias("lanes")
    )
    salt = pmod(xxhash64(*headers.columns), _lane_count(col("members")))
    with lean_settings(store.spark):
        store.write(
            "headers",
            headers.withColumn("lane", salt).drop("members"),
            compression="zstd",
        )
        stored_df = store.write("payloads", deduped_df, compression="zstd")
    if stored_df.groupBy("address").count().where("count > 1").count():
        raise ValueError("two different payloads have the same SHA-256 digest")
    store.commit()
    return store


def archive_pages(
    pages: DataFrame,
    location: str | None = None,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> Store:
    """Archive one record per (`page_id`, `url`, `html`) row, with the HTML as its UTF-8 payload.

    Among records with identical payloads of at least `min_revisit_bytes`, the one with the highest
    ID is a response and the rest are revisits that refer to it. Records with smaller payloads are
    always responses.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and line breaks in URLs
    are percent-encoded. Null IDs sort lowest. Each duplicate row produces its own record, and ties
    on ID are broken by hash. Pages are never truncated. Empty input produces an empty archive.
    Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    payloads_df = pages.select("page_id", "url", payload)
    page_key = struct(
        col("page_id").cast("long").alias("page_id"),
        xxhash64("url", "payload").alias("fingerprint"),
    )
    index_df = payloads_df.select(
        page_key.alias("page"),
        "url",
        _content_hash("payload").alias("address"),
        sha1_base32("payload").alias("sha1"),
        octet_length("payload").alias("size"),
    )
    numbered_df = (
        index_df.groupBy(*index_df.columns)
        .count()
        .selectExpr("*", "explode(sequence(1, count)) n")
    )
    unique_page_key = col("page").withField(
        "fingerprint", xxhash64("page.fingerprint", "n")
    )
    records_df = stage(
        numbered_df.withColumn("page", unique_page_key).select(*index_df.columns)
    )
    with_totals_df = with_duplicate_key_totals(
        records_df, "address", "page", {"original": (F.max, "page")}, "left"
    )
    is_revisit = expr(
        f"coalesce(original != page AND size >= {int(min_revisit_bytes)}, false)"
    )
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        _format_field("Content-Type", "text/html; charset=utf-8"),
        _format_field("Content-Length", col("size")),
    )
    embedded_bytes = when(is_revisit, 0).otherwise(col("size"))
    warc_headers = _format_headers(
        "WARC/1.1",
        _format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        _format_field("WARC-Record-ID", _record_id("page")),
        _format_field("WARC-Date", date),
        _format_field("WARC-Target-URI", coalesce(escaped_url, lit("about:blank"))),
        _format_field("WARC-Payload-Digest", concat(lit("sha1:"), "sha1")),
        _format_field("WARC-Profile", when(is_revisit, REVISIT_PROFILE)),
        _format_field("WARC-Refers-To", when(is_revisit, _record_id("original"))),
        _format_field("Content-Type", "application/http;msgtype=response"),
        _format_field("Content-Length", octet_length(http_headers) + embedded_bytes),
    )
    headers_df = with_totals_df.select(
        concat(warc_headers, http_headers).cast("binary").alias("headers"),
        "address",
        (~is_revisit).alias("embedded"),
        "members",
    )
    return _write_archive(headers_df, payloads_df, location)


def split_records(content: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield (offset, headers, payload) for each record in a plain or gzipped WARC file.

    The headers include any HTTP message headers. Raises ValueError on a malformed record.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    offset, terminator = 0, RECORD_END.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            header.startswith(b"WARC/")
            and length_match
            and stream.read(len(terminator)) == terminator
        ):
            raise ValueError(f"damaged WARC record at byte {offset}")
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
        body_start = (
            block.find(terminator) + len(terminator)
            if is_http and terminator in block
            else 0
        )
        yield offset, header + block[:body_start], block[body_start:]
        offset += len(header) + len(block) + len(terminator)


def archive_files(spark: SparkSession, path: str, location: str | None = None) -> Store:
    """Archive every record in the WARC files at `path`, with its source `file` and `offset`.

    Each task holds one whole file in memory at a time, still compressed if it is gzipped.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in itertools.batched(
                    split_records(content.as_py()), _RECORDS_PER_BATCH
                ):
                    columns = [[file_path] * len(chunk), *map(list, zip(*chunk))]
                    yield pa.record_batch(
                        columns, ["file", "offset", "headers", "payload"]
                    )

    files_df = spark.read.load(path, format="binaryFile").select("path", "content")
    schema = "file string, offset long, headers binary, payload binary"
    records_df = stage(files_df.mapInArrow(parse_batches, schema))
    hashed_df = records_df.withColumns(
        {"address": _content_hash("payload"), "embedded": lit(True)}
    )
    headers_df = with_duplicate_key_totals(
        stage(hashed_df.drop("payload")), "address", "offset", how="left"
    )
    return _write_archive(headers_df, records_df, location)


def read_archive(
    archive: Store, derived_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return every record with its `headers`, full `payload`, and original bytes as `record`.

    Revisits created by `archive_pages` get the payload they refer to, although their `record` omits
    it. The job fails if a payload is missing or no longer matches its digest. `derived_columns` are
    extra columns computed from `payload`, evaluated once per distinct payload.
    """
    valid_df = archive.read("payloads").where(
        _content_hash("payload") == col("address")
    )
    error_message = concat(lit("missing or damaged payload "), F.hex("address"))
    enriched_df = valid_df.withColumns(dict(derived_columns or {}))
    salted_df = enriched_df.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    joined_df = archive.read("headers").join(
        salted_df.hint("merge"), ["address", "lane"], "left"
    )
    validated_df = joined_df.where(
        isnull(assert_true(isnotnull("lanes"), error_message))
    )
    body = when(col("embedded"), col("payload")).otherwise(lit(b""))
    record = concat("headers", body, lit(RECORD_END.encode()))
    return validated_df.withColumn("record", record).drop("embedded", "lane", "lanes")


def write_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the `record` column to a new directory, one WARC file per partition."""
    # The text writer preserves raw bytes and appends lineSep to each value, so strip it first.
    stripped_record = substring("record", 1, octet_length("record") - len(RECORD_END))
    records.select(stripped_record.cast("string")).write.text(
        path, compression, lineSep=RECORD_END
    )
