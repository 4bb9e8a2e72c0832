"""Tests for store commits, table operations and folder compaction."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dimweave.operators.cells import with_write_stamp
from dimweave.plans.constants import create_literal_df
from dimweave.session import settings
from dimweave.sinks.published import Publisher
from dimweave.sinks.store import DimensionStore
from dimweave.sinks.tables import Table, TableSet
from tests.support import LARGE_DATA_CONF, get_executed_plan, count_shuffled_rows

NUMBERS_TABLE = Table("numbers", "id bigint")


@pytest.fixture
def tables(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path / "with space"))


@pytest.fixture
def store(spark, tmp_path) -> DimensionStore:
    return DimensionStore(spark, str(tmp_path / "with space"))


def merge(store: DimensionStore, *changes: tuple[int, str, str, str | None]) -> None:
    """Merge and commit (seq, target, key, name) changes, creating targets as needed."""
    rows = [
        (
            seq,
            target,
            target,
            key,
            "put" if name else "delete",
            "info",
            ["name"],
            name and [name],
        )
        for seq, target, key, name in changes
    ]
    schema = (
        "seq bigint, source_table string, sink_table string, row_key string, kind string, "
        "family string, qualifiers array<string>, cell_values array<string>"
    )
    version = store.checkout()
    for _, target, _, _ in changes:
        version.create(target, ["info"])
    version.merge(
        with_write_stamp(create_literal_df(store.spark, rows, schema)), "test"
    )
    version.commit()


def names(store: DimensionStore, target: str) -> dict[str, str]:
    return dict(store.table(target, {"name": ("info", "name")}).collect())


def test_uncommitted_changes_are_not_visible(spark, tables):
    version = tables.checkout()
    version.append(NUMBERS_TABLE, spark.range(3))
    version.state["position"] = 3
    assert (tables.read(NUMBERS_TABLE).count(), tables.checkout().state) == (0, {})
    version.commit()
    assert (tables.read(NUMBERS_TABLE).count(), tables.checkout().state) == (
        3,
        {"position": 3},
    )


def test_second_concurrent_commit_fails(tables):
    first = tables.checkout()
    second = tables.checkout()
    first.state["writer"], second.state["writer"] = "first", "second"
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert tables.checkout().state == {"writer": "first"}


def test_checkout_finds_latest_version_and_can_restore_earlier_one(tables):
    for number in range(1, 20):
        version = tables.checkout()
        assert version.number == number - 1
        version.state["number"] = number
        version.commit()
    tables.checkout(5).commit()
    latest = tables.checkout()
    assert (latest.number, latest.parent, latest.state) == (20, 5, {"number": 5})


def test_replaced_folders_are_listed_but_not_removed(spark, tables):
    tables.publish(NUMBERS_TABLE, spark.range(3))
    assert tables.publish(NUMBERS_TABLE, spark.range(5)).count() == 5
    tables.checkout().append(NUMBERS_TABLE, spark.range(1))

    [unused_folder] = tables.unused_folders()
    assert spark.read.parquet(unused_folder).count() == 3
    assert tables.unused_folders(keep_versions=2) == []


@pytest.mark.parametrize("name", ["../x", "a b", "", "1a", "a\n", "a/b"])
def test_invalid_target_names_are_rejected(store, name):
    with pytest.raises(ValueError, match="plain"):
        store.checkout().create(name, ["info"])
    with pytest.raises(ValueError, match="plain"):
        store.checkout().drop(name)


def test_create_preserves_existing_target_and_drop_removes_its_rows(store):
    merge(store, (1, "dim_a", "1", "lower"), (2, "Dim_A", "1", "upper"))
    version = store.checkout()
    with pytest.raises(ValueError, match="family"):
        version.create("dim_b", [])
    assert not version.create("Dim_A", ["other"])
    assert not version.drop("dim_b")
    assert version.drop("dim_a") and version.create("dim_a", ["new"])
    version.commit()

    assert store.checkout().families == {"dim_a": ["new"], "Dim_A": ["info"]}
    assert (names(store, "dim_a"), names(store, "Dim_A")) == ({}, {"1": "upper"})
    assert store.table("Dim_A").first().asDict() == {
        "row_key": "1",
        "info:name": "upper",
    }
    with pytest.raises(KeyError):
        names(store, "dim_b")


def test_merge_does_not_rewrite_existing_files(store, tmp_path):
    merge(store, (1, "dim_a", "1", "a"), (2, "dim_b", "1", "b"))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    merge(store, (3, "dim_a", "1", None))
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    assert mtimes_before.items() <= mtimes_after.items()
    assert {Path(path).parent.name for path in mtimes_after.keys() - mtimes_before} == {
        "target=dim_a"
    }
    assert (names(store, "dim_a"), names(store, "dim_b")) == ({}, {"1": "b"})


def test_compaction_preserves_tombstones(spark, store):
    with settings(spark, {"spark.dimweave.maxFolders": "2"}):
        merge(store, (1, "dim_a", "1", "a"), (2, "dim_a", "2", "b"))
        merge(store, (5, "dim_a", "1", None))
        merge(store, (3, "dim_a", "1", "older than the delete"), (6, "dim_a", "3", "c"))
    assert len(store.checkout().folders["target:dim_a"]) == 2
    assert names(store, "dim_a") == {"2": "b", "3": "c"}

    with settings(spark, {"spark.dimweave.singleTaskBytes": "0"}):
        assert "LeftAnti" in get_executed_plan(store.cells())
        assert names(store, "dim_a") == {"2": "b", "3": "c"}


def test_compacting_small_appends_does_not_rewrite_large_folder(spark, tables):
    version = tables.checkout()
    version.append(NUMBERS_TABLE, spark.range(200_000))
    [large_folder] = version.folders[NUMBERS_TABLE.name]
    with settings(spark, {"spark.dimweave.maxFolders": "3"}):
        for _ in range(4):
            version.append(NUMBERS_TABLE, spark.range(1))
    assert version.folders[NUMBERS_TABLE.name][0] == large_folder
    assert len(version.folders[NUMBERS_TABLE.name]) == 3
    assert version.read(NUMBERS_TABLE).count() == 200_004


def test_closed_partitions_are_never_rewritten(spark, tables):
    daily_table = Table("daily", "id bigint, day int", ("day",))
    version = tables.checkout()
    with settings(spark, {"spark.dimweave.maxFolders": "2"}):
        for day in (1, 1):
            version.append(
                daily_table, spark.range(1).selectExpr("id", f"{day} AS day")
            )
        closed_folders = list(version.folders[daily_table.name])
        for day in (2, 2, 2):
            version.append(
                daily_table, spark.range(1).selectExpr("id", f"{day} AS day")
            )
    assert (
        version.folders[daily_table.name][:2] == closed_folders
        and len(version.folders[daily_table.name]) == 4
    )
    assert version.read(daily_table).count() == 5


def test_unmodified_compacted_cells_are_read_without_shuffle(spark, store):
    merge(store, *((seq, "dim_a", str(seq), "old") for seq in range(500)))
    store.settle()
    assert "Exchange" not in get_executed_plan(store.cells())

    merge(store, (600, "dim_a", "1", "new"), (601, "dim_a", "2", None))
    with settings(spark, LARGE_DATA_CONF):
        cells_df = store.cells()
        assert Counter(row.cell_value for row in cells_df.collect()) == {
            "old": 498,
            "new": 1,
        }
    assert count_shuffled_rows(cells_df) < 10


def test_vacuum_deletes_dropped_target_only_if_written_by_current_run(
    spark, store, tmp_path
):
    def list_partition_folders() -> set[str]:
        return {path.parent.name for path in tmp_path.rglob("*.parquet")}

    merge(store, (1, "dim_a", "1", "a"), (2, "dim_b", "1", "b"))
    version = store.checkout()
    version.drop("dim_a")
    version.commit()
    assert store.vacuum(keep_versions=2) == []

    [unused_folder] = DimensionStore(spark, str(tmp_path / "with space")).vacuum()
    assert unused_folder.endswith("/target=dim_a") and list_partition_folders() == {
        "target=dim_a",
        "target=dim_b",
    }
    assert store.vacuum() == [] and list_partition_folders() == {"target=dim_b"}
    assert names(store, "dim_b") == {"1": "b"}


def test_published_tables_expose_current_rows_as_plain_parquet(store, tmp_path):
    def read_published_tables() -> dict[str, list[dict]]:
        return {
            table.name: pq.read_table(table).to_pylist()
            for table in output_dir.iterdir()
        }

    output_dir = tmp_path / "published"
    publisher = Publisher(store, str(output_dir))
    merge(
        store,
        *((seq, name, "1", "old") for seq, name in enumerate(["a", "b", "c", "Dim_D"])),
    )
    publisher.refresh()
    unchanged_files = list((output_dir / "Dim_D").iterdir())

    merge(store, (5, "a", "1", "new"), (6, "b", "1", None))
    version = store.checkout()
    version.drop("c")
    version.commit()
    publisher.refresh()
    old_rows, new_rows = (
        [{"row_key": "1", "info:name": name}] for name in ("old", "new")
    )
    assert read_published_tables() == {"a": new_rows, "b": [], "Dim_D": old_rows}
    assert list((output_dir / "Dim_D").iterdir()) == unchanged_files
    with pytest.raises(FileExistsError):
        Publisher(store, str(output_dir)).refresh()
