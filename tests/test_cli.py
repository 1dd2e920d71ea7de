"""Tests for the CLI and the session helpers it relies on."""

import json

import pytest

from daytide import BatchMetrics, TableSink, session
from daytide.cli import main
from daytide.sinks.tables import DayTable
from daytide.sources.catalog import SCHEMAS
from tests.stores import NOON, PATH_TEMPLATE, create_df, values, write_catalog


def test_ingest_then_backfill(spark, landing):
    landing.put_ids("03/01", "f", 1)
    landing.put_ids("02/20", "f", 2)
    command = [
        "ingest",
        f"{landing.root}/{PATH_TEMPLATE}",
        "--format",
        "json",
        "--schema",
        "id long",
        "--at",
        "2024-03-01T12:00Z",
    ]
    command += [
        "--output",
        landing.output,
        "--checkpoint",
        landing.checkpoint,
        "--partition-by",
        "path_date",
    ]
    main(command)
    assert values(spark.read.parquet(landing.output)) == [1]
    main([*command, "--backfill", "30"])
    assert values(spark.read.parquet(landing.output)) == [1, 2]


def test_inventory_ingest_metrics_and_repair(spark, landing, capsys):
    source_args = [
        f"{landing.root}/{PATH_TEMPLATE}",
        "--format",
        "json",
        "--schema",
        "id long",
        "--at",
        "2024-03-01",
    ]
    inventory_dir, metrics_dir, tables_dir = (
        str(landing.folder / name) for name in ("inventory", "metrics", "tables")
    )
    old_path = landing.put_ids("01/01", "old", 1)
    create_df(spark, "path string", [(old_path.removeprefix("logs/"),)]).write.parquet(
        inventory_dir
    )
    ingest_args = [
        "ingest",
        *source_args,
        "--inventory",
        inventory_dir,
        "--output",
        landing.output,
    ]
    main([*ingest_args, "--checkpoint", landing.checkpoint, "--pending"])
    assert "2024/01/01/old" in capsys.readouterr().out
    main(
        [
            *ingest_args,
            "--checkpoint",
            landing.checkpoint,
            "--metrics",
            metrics_dir,
            "--figure",
            "ones=count_if(id = 1)",
        ]
    )
    assert values(BatchMetrics(metrics_dir).read(spark), "ones") == [1]

    main(["ledger", *source_args, "--inventory", inventory_dir, "--output", tables_dir])
    landing.put_ids("01/01", "old", 2)
    main(
        ["repair", *source_args, "--output", tables_dir, "--first", "0", "--last", "5"]
    )
    assert values(TableSink(tables_dir).read(spark)) == [2]


def test_scan_passes_reader_options(spark, landing, capsys):
    landing.put("20240302/f", "who;n\nmade-up;1\n")
    scan_args = [
        "scan",
        landing.root + "/{YYYY}{MM}{DD}",
        "--format",
        "csv",
        "--at",
        "2024-03-01T12:00Z",
        "--time-zone",
        "+13:00",
    ]
    main(
        [
            *scan_args,
            "--option",
            "header=true",
            "--option",
            "sep=;",
            "--output",
            landing.output,
        ]
    )
    assert values(spark.read.parquet(landing.output), "who") == ["made-up"]
    main([*scan_args, "--files"])
    assert "20240302/f" in capsys.readouterr().out
    main([*scan_args, "--folders"])
    assert "|20240302|2024-03-02|" in capsys.readouterr().out


def test_reload_compact_committed_and_replay_write_tables(spark, landing):
    def run_command(command, output, *extra_args):
        source_args = [
            f"{landing.root}/{PATH_TEMPLATE}",
            "--format",
            "json",
            "--schema",
            "id long",
            "--at",
            "2024-03-01",
        ]
        main(
            [
                command,
                *source_args,
                "--output",
                str(landing.folder / output),
                *extra_args,
            ]
        )
        return str(landing.folder / output)

    landing.put_ids("02/20", "closed", 1)
    committed_path = landing.put_ids("03/01", "committed", 2)
    landing.put_ids("03/01", "uncommitted", 3)
    entry = json.dumps(
        {"path": f"file://{landing.root}/{committed_path}", "action": "add"}
    )
    landing.put("logs/a/2024/03/01/_spark_metadata/0", f"v1\n{entry}")
    assert values(DayTable(spark, run_command("reload", "open")).read()) == [2, 3]
    assert values(
        DayTable(spark, run_command("compact", "closed", "--lookback", "30")).read()
    ) == [1]
    tables_dir = run_command("committed", "tables")
    assert values(TableSink(tables_dir).read(spark)) == [2]
    assert values(
        TableSink(
            run_command("replay", "again", "--tables", tables_dir, "--through", "0")
        ).read(spark)
    ) == [2]


def test_feeds_command_prints_skipped_feeds(spark, landing, capsys):
    landing.put_ids("03/01", "f", 1)
    feeds_dir = str(landing.folder / "feeds")
    create_df(
        spark,
        SCHEMAS["feeds"],
        [(1, PATH_TEMPLATE, "json", "id long"), (2, PATH_TEMPLATE, "json")],
    ).write.parquet(feeds_dir)
    main(
        [
            "feeds",
            feeds_dir,
            "--root",
            landing.root,
            "--output",
            landing.output,
            "--at",
            "2024-03-01",
        ]
    )
    assert "no_schema" in capsys.readouterr().out


def test_report_uses_timestamp_from_at_option(spark, landing):
    catalog_dir = write_catalog(
        landing.folder / "catalog", uploads=[(1, "audit/t/2025/01/05/f", NOON, NOON, 1)]
    )
    main(
        [
            "report",
            "file_manifest",
            catalog_dir,
            "--at",
            "2025-01-06",
            "--output",
            landing.output,
        ]
    )
    assert values(spark.read.parquet(landing.output), "file_name") == ["f"]


def test_invalid_config_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["scan", "logs/{YYYY}/{MM}", "--format", "json"])
    assert "lacks {DD}" in capsys.readouterr().err


def test_scoped_settings_respect_user_config_and_are_reverted(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.stopActiveRunOnRestart"
    original_value = spark.conf.get(user_key)
    with session.settings(spark, {user_key: 99}, required={unset_key: "false"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
            original_value,
            "false",
        )
    assert spark.conf.get(unset_key, None) is None


def test_work_folder_uses_shared_dir_and_cluster_requires_checkpoint_dir(
    spark, monkeypatch
):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or session.shared_folder(
        spark
    )
    assert session.new_work_folder(spark, "job").startswith(
        shared_dir.rstrip("/") + "/job-"
    )
    monkeypatch.setattr(session, "on_one_machine", lambda spark: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._get_temp_folder(spark)
