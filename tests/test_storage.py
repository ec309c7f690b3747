"""Tests for tables, exports and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from ludomart.operators.merge import PrimaryKeyError
from ludomart.plans.directory import discover_jobs
from ludomart.session import run_concurrently
from ludomart.storage import tables
from ludomart.storage.exports import DailyExport
from ludomart.storage.scratch import (
    materialize,
    materialize_result,
    new_scratch_folder,
    scratch_scope,
)
from ludomart.storage.tables import MAX_CHANGE_SETS, KeyedTable, Table
from ludomart.warehouse.replication import RowCountMismatchError, replicate_table
from tests.builders import with_write_failure, make_df
from tests.comparing import collect_rows


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id int, value string", values)


@pytest.fixture(params=["folded", "unfolded"])
def table(spark, tmp_path, rows, request, monkeypatch):
    """Return a small table that either compacts each merge into a snapshot or uses merge-on-read."""
    monkeypatch.setattr(
        tables, "FOLDING_SHARE", 0 if request.param == "folded" else 1000
    )
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    keyed_table.create_if_absent(rows((1, "a"), (2, "b")))
    return keyed_table


def generate_rows(spark, count: int):
    return spark.range(count).selectExpr("int(id)", "md5(string(id)) AS value")


def list_table_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*"))


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_overwrites_with_null_and_is_idempotent(table, rows):
    for _ in range(2):
        table.upsert(rows((2, None), (3, "c")))
        assert collect_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]


def test_small_upsert_writes_change_set_and_large_upsert_writes_snapshot(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(generate_rows(spark, 20_000))
    files_before = list_table_files(table)
    table.upsert(rows((3, "c")))
    new_files = [
        str(path)
        for path in list_table_files(table) - files_before
        if path.suffix == ".parquet"
    ]
    assert files_before < list_table_files(table)
    assert collect_rows(spark.read.parquet(*new_files), "id") == [(3,)]

    table.upsert(generate_rows(spark, 26_000).where("id >= 19000"))
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 1
    assert table.read().count() == 26_000 and collect_rows(
        table.read().where("id = 3")
    ) == [(3, "c")]


def test_empty_batch_writes_no_files(table, rows):
    files_before = list_table_files(table)
    table.upsert(rows())
    table.delete_insert(rows(), deleting=rows())
    assert list_table_files(table) == files_before


def test_partial_upsert_preserves_omitted_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(make_df(spark, "id int, sent string, kept string", [(1, "a", "x")]))
    table.upsert(make_df(spark, "id int, sent string", [(1, None), (2, "b")]))
    assert collect_rows(table.read()) == [(1, None, "x"), (2, "b", None)]


def test_upsert_deduplicates_by_stored_or_batch_only_ordering_column(
    spark, table, rows
):
    table.upsert(rows((1, "y"), (1, "x")), last_by=["value"])
    table.upsert(
        make_df(spark, "id int, value string, place int", [(2, "x", 2), (2, "y", 1)]),
        last_by=["place"],
    )
    assert collect_rows(table.read()) == [(1, "y"), (2, "x")]


def test_rejected_batches_leave_table_unchanged(spark, table, rows):
    with pytest.raises(PrimaryKeyError):
        table.upsert(rows((2, "x"), (2, "y")))
    with pytest.raises(Exception, match="key id is null"):
        table.delete_insert(rows((None, "x"), (1, "y")))
    with pytest.raises(ValueError, match="differ in"):
        table.upsert(make_df(spark, "id int, value int", [(1, 5)]))
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.delete_insert])
def test_failed_write_is_not_visible_and_can_be_retried(table, rows, write):
    with pytest.raises(Exception, match="made to fail"):
        write(table, with_write_failure(rows((1, "x"), (2, "y"))))
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]
    write(table, rows((1, "x"), (2, "y")))
    assert collect_rows(table.read()) == [(1, "x"), (2, "y")]


def test_replacing_table_from_itself_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (2, 1)


def test_delete_insert_keeps_duplicates_and_deletes_specified_keys(spark, table, rows):
    table.delete_insert(rows((2, "x"), (2, "x"), (3, "c")))
    table.delete_insert(rows((4, "d")), deleting=rows((1, None), (3, None), (4, None)))
    assert collect_rows(Table(spark, table.path).read()) == [
        (2, "x"),
        (2, "x"),
        (4, "d"),
    ]


def test_late_arriving_row_does_not_overwrite_newer_row_even_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDING_SHARE", 1000)

    def make_batch(*values):
        return make_df(spark, "id int, value string, place int", values)

    table = KeyedTable(spark, str(tmp_path), ["id"], order_by=["place"])
    table.replace(
        make_batch((1, "start", None), (2, "start", None), (3, "start", None))
    )
    table.upsert(make_batch((1, "new", 9), (1, "older", 5)))
    table.compact()
    table.upsert(make_batch((1, "late", 7), (2, "late", 7)))
    table.upsert(make_batch((2, "later still", 3)))
    assert collect_rows(table.read(), "id", "value") == [
        (1, "new"),
        (2, "late"),
        (3, "start"),
    ]


def test_auto_compaction_merges_change_sets_and_preserves_last_label(table, rows):
    for batch_id in range(MAX_CHANGE_SETS):
        table.delete_insert(rows((2, str(batch_id))), label=str(batch_id))
    active_dirs = {Path(urlsplit(uri).path).parent for uri in table.read().inputFiles()}
    assert len(active_dirs) <= 2 and active_dirs | set(
        map(Path, table.obsolete_folders())
    ) == set(Path(table.path).iterdir())
    assert collect_rows(table.read()) == [(1, "a"), (2, str(batch_id))]
    assert table.last_label() == str(batch_id)


@pytest.mark.parametrize("order_by", [[], ["value"]])
def test_small_change_sets_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, rows, order_by
):
    table = KeyedTable(spark, str(tmp_path), ["id"], order_by)
    snapshot_files = table.replace(generate_rows(spark, 20_000)).inputFiles()
    if not order_by:
        table.delete_insert(rows(), deleting=rows((3, None)))
    for batch_id in range(MAX_CHANGE_SETS + 1):
        table.upsert(rows((batch_id % 3, f"z{batch_id:02d}")))

    active_files = table.read().inputFiles()
    assert (
        set(snapshot_files) <= set(active_files)
        and len({Path(uri).parent for uri in active_files}) <= 4
    )
    assert not {str(Path(urlsplit(uri).path).parent) for uri in active_files} & set(
        table.obsolete_folders()
    )
    assert collect_rows(table.read().where("id < 3")) == [
        (0, "z12"),
        (1, "z10"),
        (2, "z11"),
    ]
    assert table.read().count() == (20_000 if order_by else 19_999)


def test_replica_is_not_published_on_row_count_mismatch(table, rows, monkeypatch):
    source_df = rows((5, "e"))
    monkeypatch.setattr(source_df, "count", lambda: 2)
    with pytest.raises(RowCountMismatchError):
        replicate_table(source_df, table)
    assert table.read().count() == 2


def test_export_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_batch(*pairs):
        return make_df(
            spark,
            "id int, day date",
            [(id_, day and date(2024, 1, day)) for id_, day in pairs],
        )

    export = DailyExport(spark, str(tmp_path / "export"))
    export.replace_days(
        make_batch((1, 1), (2, 2), (3, 3), (4, 4), (5, None)),
        "day",
        date(2024, 1, 1),
        date(2024, 1, 3),
    )
    with pytest.raises(Exception, match="made to fail"):
        export.replace_days(
            with_write_failure(make_batch((1, 1))),
            "day",
            date(2024, 1, 1),
            date(2024, 1, 3),
        )
    for _ in range(2):
        export.replace_days(
            make_batch((9, 1), (2, 3), (3, 3)),
            "day",
            date(2024, 1, 2),
            date(2024, 1, 3),
        )
    assert collect_rows(export.read(), "id", "day_key") == [
        (1, "2024-01-01"),
        (2, "2024-01-03"),
        (3, "2024-01-03"),
    ]
    assert sorted(path.name for path in Path(export.path).iterdir()) == [
        "day_key=2024-01-01",
        "day_key=2024-01-03",
    ]
    assert collect_rows(
        spark.read.parquet(export.path, recursiveFileLookup=True), "id"
    ) == [(1,), (2,), (3,)]
    assert (
        len(export.obsolete_folders())
        == len(list(tmp_path.glob("export.runs/*"))) - 1
        > 0
    )

    export.replace_days(make_batch(), "day", date(2024, 1, 1), date(2024, 1, 3))
    assert export.read().isEmpty()


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    def get_first_input_file(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(rows((1, "a")), "kept"))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark,
            [lambda: get_first_input_file(materialize(rows((2, "b")), "removed"))],
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_materialized_result_is_readable_after_intermediate_cleanup(spark, rows):
    scratch_dir = Path(urlsplit(new_scratch_folder(spark, "any")).path).parent
    result_df = materialize_result(
        spark, "outliving", lambda: materialize(rows((1, "a")), "outlived")
    )
    assert collect_rows(result_df) == [(1, "a")] and not list(
        scratch_dir.glob("outlived-*")
    )


@pytest.mark.parametrize(
    "job",
    ["extract_game_records", "game_history", "stream_rating_moves", "backfill_games"],
)
def test_publishing_job_leaves_only_its_output_tables(spark, awkward_dir, job):
    scratch_dir = Path(urlsplit(new_scratch_folder(spark, "any")).path).parent
    paths_before = set(scratch_dir.glob("*"))
    discover_jobs()[job](spark, awkward_dir)
    assert [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - paths_before
    ] == ["run"]


def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_folder_uses_shared_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_folder(cluster_session, "x").startswith(
        "hdfs:///shared/ludomart/x-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_session("yarn"), "x")
