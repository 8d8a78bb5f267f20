"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from stampbook.cli import build_parser, build_job_kwargs, main
from stampbook.plans.campaign.rules import CampaignRules
from tests.tables import make_member_tables, purchase, read_visible_files


def options(command: str) -> dict:
    args = vars(build_parser().parse_args(command.split()))
    return build_job_kwargs(args["job"], args)


def test_options_are_parsed_by_type():
    kwargs = options(
        "first_purchase_backfill dir --first-day 2024-09-01 --type-codes 0,7 --strict"
    )
    assert kwargs["first_day"] == date(2024, 9, 1) and kwargs["strict"]
    assert kwargs["rules"] == CampaignRules(type_codes=("0", "7"))
    kwargs = options('sql_preview dir --cap none --parameters {"n":1}')
    assert (kwargs["cap"], kwargs["parameters"]) == (None, {"n": 1})


def test_run_day_defaults_to_today():
    start_date = datetime.now(UTC).date()
    assert (
        start_date
        <= options("transaction_export dir")["run_day"]
        <= datetime.now(UTC).date()
    )


@pytest.mark.parametrize(
    "command", ["no_such_job dir", "date_spine dir --output days.json"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit):
        options(command)


def test_main_runs_job_and_reports_rejected_rows_in_exit_code(
    spark, warehouse, tmp_path
):
    data_dir = warehouse(
        txn=[purchase(1), purchase(2, card_no="7x")], **make_member_tables(7)
    )
    command = ["first_qualifying_purchase", data_dir, "--run-day", "2024-10-05"]
    command += [
        "--target",
        str(tmp_path / "out"),
        "--output",
        str(tmp_path / "result.parquet"),
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert list(read_visible_files(tmp_path / "out")) == [
        "2024-10-05/first_purchases.csv"
    ]
    assert spark.read.parquet(str(tmp_path / "result.parquet")).first().card_no == 7
