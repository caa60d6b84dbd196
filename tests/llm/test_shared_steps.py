import sys
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from landfall.llm.__main__ import main
from landfall.llm.frames import stage, with_duplicate_key_totals


def test_hot_key_gets_totals_without_shuffling_to_one_partition(spark, as_if_huge):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 2, -1, id) AS key")
    totals_df = with_duplicate_key_totals(
        skewed_df, "key", "id", {"first": (F.min, "id")}
    )
    actual = totals_df.select(spark_partition_id(), "members", "first").collect()
    assert [row[1:] for row in actual] == [(3000, 2)] * 3000
    assert max(Counter(row[0] for row in actual).values()) < 2000


def test_stage_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert stage(spark.range(5).distinct()).count() == 5
    assert spark.conf.getAll == original_conf


def test_stage_limits_arrow_batch_size_unless_overridden(spark, configure):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(get_batch_sizes, "bytes long")
    assert max(stage(batch_sizes_df).collect()).bytes < 9 * 2**20
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert stage(batch_sizes_df).count() == 1


def test_cli_writes_job_output(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys, "argv", ["", "page_url_verdicts", sample, f"{tmp_path}/out"]
    )
    main()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 250
