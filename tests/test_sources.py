import csv
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from landfall.concurrency import run_concurrently
from landfall.plans.destinations import write_baseline_submission
from landfall.plans.validation import validate_inputs
from landfall.sources import files
from landfall.sources.folding import append_and_compact
from landfall.sources.schemas import SESSIONS, TEST_USERS, SchemaMismatch
from landfall.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from landfall.sources.store import Store
from landfall.sources.submission import read_submission, write_submission
from landfall.sources.tables import read_checked, read_table, create_local_dataframe
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import SimulatedCrash, collect_sorted_tuples


def test_writes_are_visible_to_new_readers_only_after_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(2))
    store.commit()
    store.append("numbers", spark.range(2, 3))
    store.facts["note"] = "more"

    reader = Store(spark, str(tmp_path))
    assert reader.read("numbers").count() == 2 and not reader.facts
    store.commit()
    assert reader.read("numbers").count() == 2
    new_reader = Store(spark, str(tmp_path))
    assert new_reader.read("numbers").count() == 3 and new_reader.facts == {
        "note": "more"
    }


def test_store_opens_latest_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(12):
        store.commit()
    assert Store(spark, str(tmp_path)).version == 12


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def prepare_submission_store(store: Store, country: str) -> Store:
    write_submission(
        store.spark.range(1).selectExpr("id", f"array('{country}') countries"), store
    )
    return store


def read_submission_lines(folder) -> list[str]:
    return sorted(
        {
            line
            for f in folder.glob("submission/*.csv")
            for line in f.read_text().split()
        }
    )


def test_rejected_commit_leaves_submission_unchanged(spark, tmp_path):
    first, second = (
        prepare_submission_store(Store(spark, str(tmp_path)), country)
        for country in "AB"
    )
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    second.reload()
    assert read_submission_lines(tmp_path) == ["0,A", "id,country"]
    assert [file.name for file in tmp_path.glob("_commits/0*")] == ["00000001.json"]


@pytest.mark.parametrize("moves, country", [(0, "A"), (1, "B"), (2, "B")])
def test_submission_recovers_from_crash_at_any_commit_step(
    spark, tmp_path, moves, country
):
    prepare_submission_store(Store(spark, str(tmp_path)), "A").commit()
    store = prepare_submission_store(Store(spark, str(tmp_path)), "B")
    real_move = files.move
    remaining_moves = [True] * moves

    def move_or_crash(*args) -> None:
        if not remaining_moves:
            raise SimulatedCrash
        remaining_moves.pop()
        real_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", move_or_crash)
        store.commit()
    for _ in range(2):
        reopened = Store(spark, str(tmp_path))
        assert read_submission_lines(tmp_path) == [f"0,{country}", "id,country"]
    prepare_submission_store(reopened, "C").commit()
    assert read_submission_lines(tmp_path) == ["0,C", "id,country"]


def test_store_expires_only_its_own_superseded_versions(spark, tmp_path):
    def commit_version(store: Store) -> str:
        store.write("numbers", spark.range(2))
        store.commit()
        return store.paths("numbers")[0]

    other_writer_path = commit_version(Store(spark, str(tmp_path)))
    store = Store(spark, str(tmp_path))
    first_path, second_path, _ = (commit_version(store) for _ in range(3))
    store.write("uncommitted", spark.range(1))
    assert store.superseded() == [other_writer_path, first_path, second_path]
    store.expire(keep=2)
    assert store.superseded() == [other_writer_path, second_path]
    store.write("numbers", spark.range(5))
    store.expire()
    assert Store(spark, str(tmp_path)).read("numbers").count() == 2
    store.commit()
    store.expire()
    assert store.superseded() == [other_writer_path]
    assert (store.read("numbers").count(), store.read("uncommitted").count()) == (5, 1)


def test_scratch_tables_can_be_released_before_application_exit(spark, tmp_path):
    def exists_on_disk(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    source_df = Store(spark, str(tmp_path)).write("numbers", spark.range(1))
    retained_df = materialize(source_df)
    released_df = materialize(source_df)
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(source_df))
    release(source_df, released_df, retained_df.select("id"))
    tables = source_df, retained_df, materialize(source_df), released_df, scoped_df
    assert list(map(exists_on_disk, tables)) == [True, True, True, False, False]


def test_route_without_rows_creates_empty_table(spark):
    store = Store(spark)
    store.route(spark.range(3), lit("full"), {"full": ["id"], "empty": ["id"]})
    assert (store.read("full").count(), store.read("empty").count()) == (3, 0)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, tmp_path)
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_falls_back_to_shared_warehouse_without_checkpoint_dir(spark, tmp_path):
    def resolve_shared_dir(master: str, warehouse: str) -> str:
        jvm_attrs = {
            name: getattr(spark.sparkContext, name) for name in ("_jvm", "_jsc")
        }
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, **jvm_attrs
        )
        settings = {"spark.sql.warehouse.dir": warehouse}
        return get_shared_folder(SimpleNamespace(conf=settings, sparkContext=context))

    assert resolve_shared_dir("yarn", "hdfs:///warehouse") == "hdfs:///warehouse"
    assert resolve_shared_dir("local[2]", f"file:{tmp_path}") == f"file:{tmp_path}"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        resolve_shared_dir("yarn", f"file:{tmp_path}")


def test_store_rejects_location_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, f"{tmp_path}/run[1]")


def test_compaction_limits_part_count_without_rewriting_base_data(spark):
    store = Store(spark)
    store.write("numbers", spark.range(100_000))
    (base_path,) = store.paths("numbers")
    for _ in range(9):
        append_and_compact(
            store, "numbers", spark.range(-1, 0, 1, 1), lambda df: df.distinct()
        )
    assert store.paths("numbers")[0] == base_path and len(store.paths("numbers")) == 4
    assert store.read("numbers").distinct().count() == 100_001


def test_submission_does_not_overwrite_unmanaged_directory(spark, awkward, tmp_path):
    (tmp_path / "submission").mkdir()
    with pytest.raises(FileExistsError, match="left alone"):
        write_baseline_submission(spark, awkward, str(tmp_path))


def test_mistyped_and_missing_columns_raise_schema_mismatch(spark, awkward, tmp_path):
    sessions_df = read_table(spark, awkward, "sessions")
    invalid_df = sessions_df.drop("action").withColumn("secs_elapsed", lit("1"))
    invalid_df.write.parquet(str(tmp_path / "sessions.parquet"))
    with pytest.raises(
        SchemaMismatch, match="action .* absent; secs_elapsed .* string"
    ):
        validate_inputs(spark, str(tmp_path))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "sessions.csv"
    path.write_text(
        ",".join(["unused", *reversed(SESSIONS.names)]) + '\nx,1,a,"",," d,""e",f\n'
    )
    expected = [("f", ' d,"e', None, None, "a", 1.0)]
    assert collect_sorted_tuples(read_checked(spark, str(path), SESSIONS)) == expected
    assert (
        collect_sorted_tuples(read_checked(spark, str(tmp_path), SESSIONS)) == expected
    )
    with pytest.raises(SchemaMismatch, match="id .* absent"):
        read_checked(spark, str(path), TEST_USERS)


def test_submission_round_trip_preserves_text_and_rank_order(spark, configure):
    configure("spark.sql.files.maxRecordsPerFile", 3)
    texts = [*EDGE_CASE_TEXTS, "two\nlines", "cr\rlf\r\n", "\t", '""', "id", "country"]
    ranked_df = create_local_dataframe(
        spark, [(t, texts) for t in texts], "id string, countries array<string>"
    )
    path = write_submission(ranked_df, store := Store(spark))
    store.commit()
    expected = [
        (user, rank, text) for user in texts for rank, text in enumerate(texts, 1)
    ]
    assert collect_sorted_tuples(read_submission(spark, path)) == sorted(expected)


def test_second_submission_overwrites_first(spark, awkward, sample, tmp_path):
    write_baseline_submission(spark, sample, str(tmp_path))
    second_df = write_baseline_submission(spark, awkward, str(tmp_path))

    written_rows = []
    for file in tmp_path.glob("submission/**/*.csv"):
        header, *records = csv.reader(file.read_text().splitlines())
        assert header == ["id", "country"]
        written_rows += [
            (user, n % 5 + 1, country) for n, (user, country) in enumerate(records)
        ]
    assert sorted(written_rows) == collect_sorted_tuples(second_df)
