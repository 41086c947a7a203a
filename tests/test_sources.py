"""Tests for stored tables, landing folders, CSV files, the catalog and scratch space."""

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, length

from hiremart import scratch
from hiremart.operators.unions import union_all
from hiremart.sources.catalog import (
    find_tables,
    find_tables_by_prefix,
    union_by_pattern,
)
from hiremart.sources.csv_files import parse_csv, read_csv_files
from hiremart.sources.files import Location
from hiremart.sources.landing import BundleFolder, ObjectFolder
from hiremart.sources.tables import Partitioning, Table, PartialCommitError
from tests.support import (
    as_tuples,
    assert_rows_equal,
    list_data_files,
    make_df,
    stopping_at,
)

SCHEMA = "day int, amount int"
ROWS = [(1, 10), (2, 20), (None, 30)]


def stack(stored, updates):
    return union_all([stored, updates])


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), Partitioning("part", col("day")))
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


def test_reading_missing_table_raises_unless_schema_is_declared(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    assert Table(spark, str(tmp_path), schema=SCHEMA).read().columns == [
        "day",
        "amount",
    ]


def test_read_returns_only_requested_partitions(table):
    assert table.partitions() == ["1", "2", "undated"]
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(table.read(["2", "undated", "9"]), ROWS[1:])
    assert_rows_equal(table.read([]), [])


def test_replace_removes_all_existing_rows(spark, table):
    table.replace(make_df(spark, [], SCHEMA))
    assert table.exists()
    assert_rows_equal(table.read(), [])


def test_merge_rewrites_only_affected_partitions_and_evolves_schema(spark, table):
    files_before = list_data_files(table.path)
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        table.merge(make_df(spark, [(2, 21, "new")], f"{SCHEMA}, note string"), stack)
    assert writer_spy.call_count == 1
    assert {
        file.parent.name for file in files_before ^ list_data_files(table.path)
    } == {"part=2"}
    assert_rows_equal(table.read(), [(*row, None) for row in ROWS] + [(2, 21, "new")])
    assert (
        len(list_data_files(Path(table.path).parent))
        == len(list_data_files(table.path))
        == len(table.read().inputFiles())
    )


def test_merge_can_empty_a_partition(spark, table):
    table.merge(
        make_df(spark, [(3, 20)], SCHEMA), lambda _, updates: updates, partitions=["2"]
    )
    assert_rows_equal(table.read(), [(1, 10), (3, 20), (None, 30)])


@pytest.mark.parametrize(
    "stop",
    [(1, True), (2, False), (2, True)],
    ids=["begun", "overwritten", "state written"],
)
def test_retrying_interrupted_batch_is_idempotent(spark, table, stop):
    updates = make_df(spark, [(1, 11), (4, 40)], SCHEMA)
    with stopping_at(Location, "write_marker", *stop):
        table.merge(updates, stack, batch=7)
    table.merge(updates, stack, batch=7)
    assert_rows_equal(table.read(), [*ROWS, (1, 11), (4, 40)])


def test_recover_restores_partitions_after_interrupted_overwrite(
    spark, table, tmp_path
):
    root = Path(table.path)
    staging = Path(table.path, ".spark-staging-killed")
    old_partition = shutil.copytree(root / "part=2", tmp_path / "old")
    with stopping_at(Location, "write_marker", call=2):
        table.merge(make_df(spark, [(1, 11), (2, 21), (None, 31)], SCHEMA), stack)
    # Simulate a crash mid-commit: one partition is replaced, one is missing and one still has the old data.
    staging.mkdir()
    (staging / "_SUCCESS").touch()
    for name in ("part=1", "part=2"):
        (root / name).rename(staging / name)
    old_partition.rename(root / "part=2")
    table.recover()
    assert_rows_equal(table.read(), [*ROWS, (1, 11), (2, 21), (None, 31)])
    table.merge(make_df(spark, [(1, 12)], SCHEMA), stack)
    table.recover()
    assert_rows_equal(table.read(), [*ROWS, (1, 11), (2, 21), (None, 31), (1, 12)])


def test_partially_committed_table_raises_until_replaced(spark, table, tmp_path):
    def fail_mid_commit(*_, **__):
        Path(table.path, "part=1").rename(tmp_path / "lost")
        raise PySparkException("made-up failure")

    with mock.patch.object(DataFrameWriter, "save", fail_mid_commit), pytest.raises(
        PySparkException
    ):
        table.merge(make_df(spark, [(1, 11)], SCHEMA), stack)
    for operation in (table.read, table.recover):
        with pytest.raises(PartialCommitError):
            operation()
    table.replace(make_df(spark, ROWS, SCHEMA))
    assert_rows_equal(table.read(), ROWS)


def test_append_evolves_schema_and_compact_merges_files(spark, table):
    table.append(make_df(spark, [(2, "new")], "day int, note string"))
    assert len(list_data_files(table.path)) == 4
    table.compact(["2"])
    assert len(list_data_files(table.path)) == 3
    assert_rows_equal(table.read(), [(*row, None) for row in ROWS] + [(2, None, "new")])


def test_append_does_not_commit_task_output_from_interrupted_append(spark, table):
    stale_task_path = (
        f"{table.path}/_temporary/0/task_202601010000_0001_m_000000/part=5"
    )
    make_df(spark, [(5, 50)], SCHEMA).write.parquet(stale_task_path)
    table.append_unknown(make_df(spark, [(5, 50)], SCHEMA), ["day"])
    assert_rows_equal(table.read(), [*ROWS, (5, 50)])


def test_truncated_marker_does_not_cause_data_loss(spark, table):
    Path(table.path, "_table.json").write_text("")
    assert not table.create_if_missing(make_df(spark, [], SCHEMA))
    assert_rows_equal(table.read(), ROWS)


def test_failed_replace_preserves_existing_table_and_creates_no_new_table(
    spark, table, tmp_path
):
    failing_df = make_df(spark, ROWS, SCHEMA).withColumn(
        "amount", expr("if(day = 2, raise_error('made up'), 0)")
    )
    new_table = Table(spark, str(tmp_path / "new"))
    for target in (table, new_table):
        with pytest.raises(PySparkException, match="made up"):
            target.replace(failing_df)
    assert_rows_equal(table.read(), ROWS)
    table.recover()
    assert_rows_equal(table.read(), ROWS)
    assert not new_table.exists()


def test_append_unknown_skips_existing_keys(spark, table):
    for _ in range(2):
        table.append_unknown(
            make_df(spark, [(1, 99), (None, 99), (5, 50)], SCHEMA), ["day"]
        )
    assert_rows_equal(table.read(), [*ROWS, (5, 50)])


def test_object_folder_preserves_keys_and_full_content(spark, tmp_path):
    root = tmp_path / "landing zone"
    objects = {
        "raw/ingest_date=2026-01-01/a+b & 100%_%20.json": '{\n"é": 1\n}',
        "raw/ingest_date=2026-01-02/x/y.json": "[",
        "raw/ingest_date=2026-01-02/.net/_a: *.json": "{}",
        "_empty.json": "",
        "a/b/c/d/e/f.json": "deep",
    }
    for key, content in {**objects, "raw/notes.txt": "not landed"}.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(content, "utf-8")
    assert_rows_equal(
        ObjectFolder(spark, str(root), suffix=".json").read(), objects.items()
    )


def test_bundles_round_trip_arbitrary_keys_and_content(spark, tmp_path):
    objects = [
        ("raw/ingest_date=2026-01-01/é:*.json", '{"cut \\ud83d\r\n'),
        ("_hidden", ""),
    ]
    folder = BundleFolder(spark, str(tmp_path / "landing"))
    assert folder.read().isEmpty()
    folder.append(make_df(spark, objects, "object_key string, content string"))
    assert_rows_equal(folder.read().drop("run_id"), objects)
    assert_rows_equal(folder.read_days(["2026-01-01"]).drop("run_id"), objects[:1])


def test_bundles_support_very_large_files(spark, tmp_path):
    folder = BundleFolder(spark, str(tmp_path / "landing"))
    folder.append(
        spark.sql(
            "SELECT 'big' AS object_key, repeat('x', 21000000 + int(id)) AS content FROM range(1)"
        )
    )
    assert_rows_equal(folder.read().select(length("content")), [(21_000_000,)])


def test_csv_files(spark, tmp_path):
    lines = [
        "",
        "wrong header ",
        '"a,""b""",1',
        '5" disk,2',
        ' c\\ ,""',
        "",
        '"two\nlines",3',
        "short",
        "x,1,2",
        "y,z",
    ]
    (tmp_path / "rules.csv").write_bytes("\r\n".join(lines).encode())
    records = parse_csv(read_csv_files(spark, str(tmp_path)), "name string, size int")
    valid_rows = [('a,"b"', 1), ('5" disk', 2), (" c\\ ", None), ("two\nlines", 3)]
    assert_rows_equal(
        records.filter("NOT is_rejected").select("name", "size"), valid_rows
    )
    assert_rows_equal(
        records.filter("is_rejected").select("record"),
        [("short",), ("x,1,2",), ("y,z",)],
    )


def test_tables_are_found_by_pattern_across_schemas(spark):
    names = [
        "feed_a.jobs_1",
        "feed_a.jobs_2",
        "feed_a.jobs_old",
        "feed_b.jobs_1",
        "misc.jobs_3",
    ]
    for index, name in enumerate(names):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
        make_df(spark, [(index,)], "n int").write.saveAsTable(name)
    spark.range(1).createOrReplaceTempView("jobs_view")
    assert find_tables_by_prefix(spark, "misc", "JOBS") == [("misc", "jobs_3")]
    assert find_tables(spark, "feed%", "nothing%") == []
    unioned = union_by_pattern(spark, "FEED%", "jobs%", exclude="%OLD")
    assert as_tuples(unioned) == [
        ("feed_a.jobs_1", 0),
        ("jobs_2", 1),
        ("feed_b.jobs_1", 3),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        assert scratch.materialize(spark.range(3), folder).count() == 3
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    with scratch.scratch_scope(spark):
        assert scratch.materialize(outer_df).count() == 3
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_spark)
