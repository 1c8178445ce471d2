"""CLI tests against a warehouse that is first loaded through the CLI from synthetic files."""

import json

import pytest

from starload import cli, jobs
from starload.parallel import for_each_in_parallel
from tests.helpers import HEADER, line, collect_row_counts, make_sale, sales

SALES_LINES = [
    line(),
    line(revenue=300, dealer_id="D2", date_id="DT00002"),
    line(revenue="unreadable"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "sales.csv").write_text("\n".join([HEADER, *SALES_LINES]))
    return base_dir


@pytest.fixture(scope="module")
def run(spark, folder):
    def run_cli(*arguments):
        cli.main(
            ["--root", str(folder / "warehouse"), "--name", "cli", *map(str, arguments)]
        )

    run_cli("load-files", folder / "sales.csv")
    run_cli("load")
    run_cli("upkeep", "train-price-model")
    return run_cli


def test_sql_command_queries_loaded_star_schema(spark, run, tmp_path):
    statement = "SELECT dealer_id, revenue FROM cli_gold.factsales JOIN cli_gold.dim_dealer USING (dim_dealer_key)"
    run("sql", statement, "--output", tmp_path / "result")
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "result"))) == {
        ("D1", 100): 1,
        ("D2", 300): 1,
    }


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["load"], "Nothing new."),
        (["copy-to-bronze"], "Nothing new."),
        (["load-late-rows"], "rows_before"),
        (["status"], "DT00002"),
        (["show", "quarantine"], "bad_number"),
        (["show", "dim_model"], "Ax-M1"),
        (["forecast", "2024-02-01"], "2024-07-01"),
    ],
)
def test_commands_print_expected_output(run, capsys, arguments, printed):
    run(*arguments)
    assert printed in capsys.readouterr().out


def test_check_headers_reports_valid_header(run, folder, capsys):
    run("check-headers", folder / "sales.csv")
    assert "true|" in capsys.readouterr().out


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.purpose in help_text
        for name, job in jobs.REPORTS.items()
    )


def test_every_file_ingestion_command_appends_one_load(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "sales.csv").write_text(f"{HEADER}\n{line()}")
    commands = [
        ["load-inbox"],
        ["load-uploads"],
        *(["load-files", "--mode", mode] for mode in jobs.LINE_LOAD_MODES),
    ]
    for command in commands:
        cli.main(
            [
                "--root",
                warehouse.root,
                "--name",
                warehouse.name,
                *command,
                str(tmp_path / "inbox"),
            ]
        )
    assert collect_row_counts(warehouse.source.read(), "load_no") == dict.fromkeys(
        range(1, len(commands) + 1), 1
    )


def test_every_report_writes_output(spark, run, tmp_path):
    for_each_in_parallel(
        spark,
        lambda report: run("report", report, "--output", tmp_path / report),
        jobs.REPORTS,
    )
    assert {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")} == set(
        jobs.REPORTS
    )


def test_maintenance_jobs_preserve_total_revenue(spark, run, capsys):
    for job in jobs.MAINTENANCE_JOBS:
        run("upkeep", job)
        assert (
            spark.sql("SELECT sum(revenue) FROM cli_gold.factsales").first()[0] == 400
        ), job
    run("rebuild")
    run("superseded")
    assert "gold/factsales/v1\n" in capsys.readouterr().out


def test_stream_command_processes_input_directory(spark, run, tmp_path, capsys):
    sales(spark, make_sale(branch_name="Streamed")).write.parquet(
        str(tmp_path / "arrived")
    )
    run("stream", "yearly-branch-units", tmp_path / "arrived")
    assert "Streamed" in capsys.readouterr().out
