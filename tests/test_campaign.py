"""Tests for first-purchase rule edge cases and the campaign's output files."""

from datetime import date, datetime, timedelta

import pytest

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.errors import RejectedRowsError
from stampbook.plans.campaign.delivery import (
    first_purchase_backfill,
    first_qualifying_purchase,
)
from stampbook.plans.campaign.rules import CampaignRules
from tests.comparison import assert_same_rows
from tests.tables import make_member_tables, purchase, read_visible_files, write_objects

HEADER = (
    b"transaction_id,card_no,total_txn_value,transaction_date,registration_date,day_diff,mobile,"
    b"name,partition_dt\n"
)
YESTERDAY = DEFAULT_RUN_DATE - timedelta(days=1)


def get_delivered_ids(spark, data_dir, **options):
    rows = first_qualifying_purchase(spark, data_dir, **options).collect()
    return sorted(row.transaction_id for row in rows)


def test_eligibility_window_bounds_are_inclusive(spark, warehouse):
    day_offsets = [(days, 0) for days in (-3, -2, 30, 31)] + [
        (0, days) for days in (-3, -2, 30, 31)
    ]
    tables = {"txn": [], "cards": [], "app_members": []}
    for card, offsets in enumerate(day_offsets):
        tables["txn"].append(purchase(card, card_no=str(card)))
        for table, days in zip(("cards", "app_members"), offsets):
            tables[table] += make_member_tables(
                card, day=DEFAULT_RUN_DATE - timedelta(days)
            )[table]
    assert get_delivered_ids(spark, warehouse(**tables)) == [1, 2, 5, 6]


def test_selects_lowest_qualifying_id_regardless_of_timestamp(spark, warehouse):
    txn = [
        purchase(1, total_txn_value=29.99),
        purchase(2, tx_type_code="04"),
        purchase(3, total_txn_value=None),
        purchase(
            4,
            card_no="007",
            total_txn_value=30.0,
            transaction_date=datetime(2024, 10, 6),
        ),
        purchase(5, card_no=" 7 "),
    ]
    data_dir = warehouse(txn=txn, **make_member_tables(7))
    assert get_delivered_ids(spark, data_dir) == [4]
    assert get_delivered_ids(spark, data_dir, rules=CampaignRules(min_amount=40)) == [5]


def test_repeat_buyer_produces_header_only_file(spark, warehouse, tmp_path):
    data_dir = warehouse(
        txn=[purchase(1, YESTERDAY), purchase(2)], **make_member_tables(7)
    )
    assert get_delivered_ids(spark, data_dir, target=str(tmp_path)) == []
    assert read_visible_files(tmp_path) == {"2024-10-05/first_purchases.csv": HEADER}


def test_rerun_overwrites_only_its_own_file_and_reports_commas(
    spark, warehouse, tmp_path
):
    members = make_member_tables(7)
    members["cards"][0] |= {"first_name": " Lee, A\\B\nC\t", "mobile_original": "1,2"}
    other_files = {
        "2024-10-04/first_purchases.csv": b"yesterday",
        "2024-10-05/notes.txt": b"kept",
    }
    target = write_objects(tmp_path / "out", other_files)
    first_qualifying_purchase(spark, warehouse(), target=target)
    data_dir = warehouse(txn=[purchase(1)], **members)
    first_qualifying_purchase(
        spark, data_dir, target=target, rejects_dir=str(tmp_path / "rejects")
    )

    record = b"1,7,50.0,2024-10-05 12:00:00.000000,2024-10-01,4,12,Lee A\\\\B\\\nC,2024-10-05\n"
    expected_output = {"2024-10-05/first_purchases.csv": HEADER + record}
    assert read_visible_files(tmp_path / "out") == other_files | expected_output
    assert not list((tmp_path / "out").glob("_*"))
    comma_cells_df = spark.read.parquet(str(tmp_path / "rejects" / "comma_cells"))
    expected = [("mobile", "1,2"), ("name", " Lee, A\\B\nC\t")]
    assert_same_rows(comma_cells_df.select("column_name", "cell_value"), expected)


def test_malformed_cards_are_quarantined_and_fail_in_strict_mode(
    spark, warehouse, tmp_path
):
    txn = [purchase(1, card_no="7x"), purchase(2), purchase(3, card_no=None)]
    data_dir = warehouse(txn=txn, **make_member_tables(7))
    options = {
        "target": str(tmp_path / "out"),
        "rejects_dir": str(tmp_path / "rejects"),
    }
    with pytest.raises(RejectedRowsError):
        first_qualifying_purchase(spark, data_dir, strict=True, **options)
    assert read_visible_files(tmp_path / "out") == {}
    assert get_delivered_ids(spark, data_dir, **options) == [2]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "rejects" / "malformed_cards" / "txn")
    )
    assert_same_rows(quarantine_df.select("transaction_id", "card_no"), [(1, "7x")])


def test_quarantine_from_excludes_earlier_partitions(spark, warehouse, tmp_path):
    malformed = [purchase(1, YESTERDAY, card_no="7x"), purchase(2, card_no="8x")]
    valid = [purchase(3, YESTERDAY), purchase(4), purchase(5, card_no="8")]
    members = {
        table: rows + make_member_tables(8)[table]
        for table, rows in make_member_tables(7).items()
    }
    data_dir = warehouse(txn=malformed + valid, **members)
    for start_date, expected in [(None, [(1,), (2,)]), (DEFAULT_RUN_DATE, [(2,)])]:
        rejects_dir = tmp_path / str(start_date)
        options = {"rejects_dir": str(rejects_dir), "quarantine_from": start_date}
        assert get_delivered_ids(spark, data_dir, **options) == [5]
        quarantine_df = spark.read.parquet(str(rejects_dir / "malformed_cards" / "txn"))
        assert_same_rows(quarantine_df.select("transaction_id"), expected)


def test_publish_error_fails_job(spark, empty_dir, tmp_path):
    (tmp_path / "2024-10-05" / "first_purchases.csv").mkdir(parents=True)
    with pytest.raises(OSError, match="Could not publish"):
        first_qualifying_purchase(spark, empty_dir, target=str(tmp_path))


def test_backfill_output_matches_daily_runs(spark, warehouse, tmp_path):
    days = [date(2024, 10, 3), YESTERDAY, DEFAULT_RUN_DATE]
    txn = [
        purchase(transaction_id, day) for transaction_id, day in zip((5, 6, 1), days)
    ]
    data_dir = warehouse(txn=txn, **make_member_tables(7))
    for day in days:
        first_qualifying_purchase(
            spark, data_dir, run_day=day, target=str(tmp_path / "daily")
        )
    df = first_purchase_backfill(
        spark, data_dir, first_day=days[0], target=str(tmp_path / "all")
    )
    assert_same_rows(df.select("transaction_id"), [(5,), (1,)])
    assert read_visible_files(tmp_path / "all") == read_visible_files(
        tmp_path / "daily"
    )
