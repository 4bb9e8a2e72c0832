"""Each CLI command runs end to end using only its command-line arguments."""

import pytest

from dimweave.cli import main
from dimweave.sinks.store import DimensionStore
from dimweave.sinks.tables import TableSet
from dimweave.streaming import sync, taps
from tests import made_up
from tests.made_up import START_TIME, change, make_log_record


@pytest.fixture
def run(spark, tmp_path):
    log = [change(seq, "customer", "insert", {"id": seq}) for seq in (1, 3, 2000)]
    log.append(make_log_record(2, "{"))  # Intentionally truncated JSON.
    data_dir = made_up.write_data_folder(
        tmp_path / "data",
        change_log=log,
        startup_rules=[("customer", "dim_customer", "info", "id", "id")],
        dim_catalog=[("dim_customer", ["info"], START_TIME)],
        dim_cells=[("dim_customer", "stored", "info", "unlisted", "", START_TIME)],
        source_dump=[(1, "east", "customer", '{"id":"dumped"}')],
        broker_records=[("erp_changes", 0, 5, START_TIME, None, log[0][3].encode())],
    )
    placeholders = {
        "STORE": ["--store", f"{tmp_path}/store"],
        "OUT": ["--out", f"{tmp_path}/out"],
    }
    placeholders["DRAIN"] = ["--checkpoint", f"{tmp_path}/progress", "--drain"]

    def run_command(command: str) -> int:
        arguments = [
            arg for token in command.split() for arg in placeholders.get(token, [token])
        ]
        reads_data = arguments[0] not in ("settle", "publish", "list-unused")
        return main(arguments + ["--data", data_dir] * reads_data)

    return run_command


@pytest.mark.parametrize(
    ("lines", "keys"),
    [
        (
            ["adopt STORE", "sync STORE DRAIN", "recover STORE"],
            {"stored", "1", "3", "2000"},
        ),
        (["sync-topic STORE DRAIN"], {"1"}),
        (
            [
                "sync-topic STORE DRAIN --group late --start latest",
                "sync-topic STORE DRAIN",
            ],
            set(),
        ),
        (["daily STORE --through 2025-03-03"], {"1", "3"}),
        (["replay STORE"], {"1", "3", "2000"}),
        (["restore STORE --moment 2025-03-03T00:03"], {"stored", "1"}),
        (["adopt STORE", "load-dump STORE", "purge STORE"], {"dumped"}),
    ],
)
def test_store_commands(spark, run, tmp_path, lines, keys):
    assert [run(line) for line in lines] == [0] * len(lines)
    cells_df = DimensionStore(spark, f"{tmp_path}/store").cells()
    assert {row.row_key for row in cells_df.collect()} == keys


@pytest.mark.parametrize(
    ("line", "folder", "table", "rows"),
    [
        ("route-only STORE DRAIN", "store", sync.ROUTED_CHANGES, 3),
        ("tap OUT DRAIN --label >", "out", taps.TAPPED, 1),
        ("tap OUT DRAIN --files-per-batch 1", "out", taps.TAPPED, 1),
        ("tap-rules OUT DRAIN", "out", taps.RULE_FEED, 1),
        ("archive OUT DRAIN --start 2025-03-03", "out", taps.ARCHIVE, 1),
    ],
)
def test_feed_commands(spark, run, tmp_path, line, folder, table, rows):
    assert run(line) == 0
    assert TableSet(spark, f"{tmp_path}/{folder}").read(table).count() == rows


def test_settle_publish_and_list_unused_commands(spark, run, tmp_path, capsys):
    lines = ["sync STORE DRAIN --keep-versions 1", "settle STORE", "publish STORE OUT"]
    assert [run(line) for line in [*lines, "list-unused STORE"]] == [0] * 4
    assert spark.read.parquet(f"{tmp_path}/out/dim_customer").count() == 3
    assert capsys.readouterr().out.strip().endswith("/target=dim_customer")


def test_query_writes_result_to_new_folder(spark, run, tmp_path):
    assert run("query --name drop_markers OUT") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_strict_sync_reports_halt_on_stderr(run, capsys):
    assert run("sync STORE DRAIN --strict") == 1
    assert "halted at change_log seq 2: bad_json" in capsys.readouterr().err
