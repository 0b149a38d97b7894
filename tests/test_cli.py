"""Tests for the CLI, invoked as a scheduler would invoke it."""

from importlib import resources

import pytest

from tests.support import assert_equals_sql
from zonewright import Warehouse
from zonewright.cli import main
from zonewright.jobs.loading.upserts import apply_lead_deletes
from zonewright.jobs.modelling.spec_models import sanitized_accounts
from zonewright.jobs.plain_sql import plain_sql


@pytest.fixture
def place(spark, tmp_path):
    return ["--warehouse", str(tmp_path), "--environment", "qa"]


def test_job_accepts_only_its_own_parameters(spark, tiny_data, tmp_path):
    command = ["job", "top_channel_partners", "--data", tiny_data]
    assert main([*command, "--set", "top=1", "--output", str(tmp_path / "top")]) == 0
    assert {
        row.partner_rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
    assert main([*command, "--interval", "1 minute"]) == 1
    assert (
        main(["job", "cast_legacy_leads", "--data", tiny_data, "--set", "strict=true"])
        == 1
    )
    assert (
        main(
            [
                "job",
                "replace_lead_landing",
                "--data",
                tiny_data,
                "--set",
                "columns=id long",
            ]
        )
        == 1
    )


def test_backfill_preserves_previously_backfilled_days(
    spark, tiny_data, tmp_path, place
):
    for month in (2, 4):
        date_args = [
            "--set",
            f"first_day=2024-0{month}-01",
            "--set",
            f"last_day=2024-0{month}-20",
        ]
        assert (
            main(
                [
                    "job",
                    "backfill_load_days",
                    "--data",
                    tiny_data,
                    *place,
                    *date_args,
                    "--batch-id",
                    "fix",
                ]
            )
            == 0
        )
    activities = Warehouse(spark, str(tmp_path), "qa").read(
        "qa_landing.activity_by_day"
    )
    assert {
        row.load_day.month for row in activities.filter("batch_id = 'fix'").collect()
    } == {2, 4}


def test_spec_directory_runs_in_dependency_order(tiny_data, place, capsys):
    specs_dir = str(resources.files("zonewright.jobs.modelling"))
    assert main(["models", "--data", tiny_data, "--specs", specs_dir, *place]) == 0
    outcomes = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert outcomes == [
        [name, "built"] for name in ("all_firms", "firm_conversions", "golden_firm")
    ]


def test_model_from_stored_staging_matches_model_from_landing(spark, tiny_data, place):
    for load_args in (["--until", "2024-04-01"], ["--since", "2024-04-01"]):
        assert (
            main(["job", "refresh_staging", "--data", tiny_data, *place, *load_args])
            == 0
        )
    assert (
        main(
            [
                "models",
                "--data",
                tiny_data,
                "--model",
                "all_accounts",
                "--stored-staging",
                *place,
            ]
        )
        == 0
    )
    assert main(["table", "all_accounts", "--publish", *place]) == 0
    columns = "account_row_id, account_name, parent_name"
    expected_sql = f"SELECT {columns} FROM ({plain_sql(sanitized_accounts)})"
    assert_equals_sql(
        spark.sql(f"SELECT {columns} FROM qa.all_accounts").toArrow(),
        expected_sql,
        tiny_data,
    )


def test_invalid_model_returns_nonzero_exit_code(tiny_data, place, caplog):
    assert main(["models", "--data", tiny_data, "--model", "team_roster", *place]) == 1
    assert "unknown join type 'LOOKUP'" in caplog.text
