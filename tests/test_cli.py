import os
import subprocess
import sys
from pathlib import Path

import pytest

import papertrends
from papertrends.cli import main
from papertrends.sources.store import Store
from tests.support import read_table, collect_tuples


def test_store_lifecycle_from_import_to_reset(spark, awkward_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    for command in (
        ["import"],
        ["run-week", "--date", "2025-01-12"],
        ["backfill"],
        ["delete"],
    ):
        main([*command, "--input", awkward_dir, *store_args])
    assert "rows_added" in capsys.readouterr().out
    main(["compact", *store_args])
    main(["report", *store_args, "--to", str(tmp_path / "report")])
    assert len(list((tmp_path / "report").glob("section=*"))) == 8

    paper_count = Store(spark, tmp_path / "store").open().read("paper").count()
    sql_process = subprocess.run(
        [
            sys.executable,
            "-m",
            "papertrends",
            "sql",
            "SELECT -count(*) FROM paper",
            *store_args,
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(papertrends.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert f"-{paper_count}|" in sql_process.stdout, sql_process.stderr

    main(["reset", *store_args])
    assert not list((tmp_path / "store").iterdir())


def test_ingests_response_files_and_merges_papers(spark, awkward_dir, tmp_path, capsys):
    input_args = ["--input", awkward_dir]
    store_args = ["--store", str(tmp_path / "store")]
    responses_dir = str(tmp_path / "responses")
    outcomes_dir = str(tmp_path / "fates")
    main(["save-pages", *input_args, "--to", responses_dir])
    main(
        [
            "run-responses",
            responses_dir,
            *input_args,
            *store_args,
            "--output",
            outcomes_dir,
        ]
    )
    for command in (
        ["index"],
        ["merge"],
        ["delete", *input_args, "--follow-merges"],
        ["usage"],
    ):
        main([*command, *store_args])
    main(
        [
            "plan",
            "--start",
            "2024-12-01",
            "--today",
            "2025-02-01",
            *input_args,
            *store_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in ("paper_index", "paper_alias", "needs_fetch"))

    store = Store.existing(spark, tmp_path / "store")
    canonical_keys = {row[:2]: row[2:4] for row in store.read("paper_alias").collect()}
    loaded = collect_tuples(
        spark.read.parquet(outcomes_dir).where("accepted"), "api_name", "id"
    )
    removed = [
        (r["api_name"], r["api_id"]) for r in read_table(awkward_dir, "paper_removals")
    ]
    expected = {canonical_keys.get(key, key) for key in loaded} - {
        canonical_keys.get(key, key) for key in removed
    }
    assert set(collect_tuples(store.read("paper"), "api_name", "api_id")) == expected


def test_writes_query_result_to_new_directory(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "table_row_counts",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "sizes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sizes")).count() == 4


def test_invalid_date_raises_usage_error(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "run-week",
                "--date",
                "2025-13-01",
                "--input",
                "x",
                "--store",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())


def test_missing_store_is_not_treated_as_empty(spark, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["sql", "SELECT * FROM paper", "--store", str(tmp_path)])
    assert not list(tmp_path.iterdir())
