import base64
import gzip
import hashlib

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count_if, length, lit, spark_partition_id

from landfall.llm import jobs, jobs_sql, warc
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe, table_path
from tests.llm.corpora import run_corpus_sql, with_clashing_columns
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which attempt WARC header injection.
PAGES = [
    (1, "http://a/", "<p>same é</p>"),
    (7, "http://b/\r\nWARC-Type: forged", "<p>same é</p>"),
    (-3, None, "<p>same é</p>"),
    (None, "http://c/", "<p>same é</p>"),
    (4, "http://d/", None),
    (5, "http://e/", ""),
    (6, "http://f/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" + "x" * 10**6),
]


def pages(spark, rows):
    return with_clashing_columns(create_local_dataframe(spark, rows, PAGE_SCHEMA))


def read_sorted_records(archive: Store) -> list[bytes]:
    return sorted(bytes(row.record) for row in warc.read_archive(archive).collect())


def test_deduplicates_payloads_with_revisit_records(spark, tmp_path):
    pages(spark, [*PAGES, *PAGES[:2]]).write.parquet(table_path(str(tmp_path), "pages"))
    listing_df = jobs.archive_and_list_pages(
        spark, str(tmp_path), f"{tmp_path}/archive"
    )
    original_ids = {None: 7, -3: 7, 1: 7, 4: 5}
    expected = set()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    expected |= {(*row[:3], "revisit", 7) for row in expected if row[0] == 7}
    assert (
        len(actual := collect_sorted_tuples(listing_df)) == len(PAGES) + 2
        and set(actual) == expected
    )
    assert Store(spark, f"{tmp_path}/archive").read("payloads").count() == 3


def test_records_round_trip_through_warc_files(spark, tmp_path):
    archive = warc.archive_pages(pages(spark, PAGES), min_revisit_bytes=1)
    records = read_sorted_records(archive)
    assert (
        sum(record.startswith(b"WARC/1.1\r\nWARC-Type: revisit") for record in records)
        == 3
    )
    warc.write_files(warc.read_archive(archive), f"{tmp_path}/files")
    assert (
        read_sorted_records(warc.archive_files(spark, f"{tmp_path}/files")) == records
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    def build_record(headers: bytes, block: bytes) -> bytes:
        return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
            headers,
            len(block),
            block,
        )

    # Synthetic records with a binary payload that is not valid text.
    http_header = b"Content-Type: application/http; msgtype=response\r\n"
    image = bytes(range(256))
    input_records = [
        build_record(b"WARC-Type: warcinfo\r\n", b"software: test\r\n\r\n"),
        build_record(http_header, b"HTTP/1.0 200 OK\r\nDate: Monday\r\n\r\n" + image),
        build_record(http_header, b"HTTP/1.0 200 OK\r\nDate: \xff\r\n\r\n" + image),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, input_records))
    )
    archive = warc.archive_files(spark, f"{tmp_path}/crawl.warc.gz")
    assert archive.read("payloads").count() == 2
    sorted_df = warc.read_archive(archive).coalesce(1).sortWithinPartitions("offset")
    warc.write_files(sorted_df, f"{tmp_path}/files", compression="none")
    assert next(tmp_path.glob("files/part-*")).read_bytes() == b"".join(input_records)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.split_records(input_records[1][:-9]))


def test_skewed_payload_records_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    crawl_df = spark.range(9000).selectExpr(
        "id page_id", "'u' url", "string(sign(id % 3) * id) html"
    )
    records_df = warc.read_archive(warc.archive_pages(crawl_df))
    hot_key_count = count_if(col("payload").cast("string") == "0.0")
    partition_counts = [
        count
        for _, count in records_df.groupBy(spark_partition_id())
        .agg(hot_key_count)
        .collect()
    ]
    assert sum(partition_counts) == 3000 and max(partition_counts) < 1500


def test_read_fails_on_corrupt_payload(spark):
    archive = warc.archive_pages(pages(spark, PAGES[:1]))
    archive.write(
        "payloads", archive.read("payloads").withColumn("payload", lit(b"rotten"))
    )
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        read_sorted_records(archive)
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        warc.read_archive(archive, {"size": length("payload")}).select("size").collect()


def test_empty_input_produces_empty_archive(spark):
    assert read_sorted_records(warc.archive_pages(pages(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample):
    expected_df = spark.createDataFrame(
        run_corpus_sql(jobs_sql.ARCHIVED_PAGES, sample, "pages")
    )
    assert collect_sorted_tuples(
        jobs.archive_and_list_pages(spark, sample)
    ) == collect_sorted_tuples(expected_df)
