"""Test that incrementally updated tables stay correct across reruns and failures."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stampbook.errors import RejectedRowsError
from stampbook.plans.campaign.ledger import reward_ledger_merge
from stampbook.plans.estimates.reach import approx_rolling_reach
from stampbook.plans.members.master import member_master
from stampbook.plans.quality.fields import card_number_audit
from stampbook.plans.sales.daily import restate_late_days
from stampbook.plans.sales.products import enriched_line_facts
from stampbook.plans.steps.inputs import strict_cast
from stampbook.sinks import restated
from stampbook.sinks.incremental import IncrementalTable
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import FileStore
from tests.comparison import assert_same_rows
from tests.tables import (
    make_member_tables,
    make_merchant_tables,
    purchase,
    read_visible_files,
)

OCTOBER_DATES = {day: date(2024, 10, day) for day in range(1, 8)}


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture
def counters(spark, tmp_path):
    return IncrementalTable(
        spark, str(tmp_path), "id bigint, n bigint", add_up, fan_in=2
    )


def make_ones_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", F.lit(1).cast("bigint"))


def test_commits_are_idempotent_across_replays_and_compactions(spark, counters):
    applied = [
        counters.commit(make_ones_df(spark, 2), version)
        for version in (0, 1, 1, 2, 9, 10, 2)
    ]
    assert applied == [True, True, False, True, True, True, False]
    assert counters.version() == 10
    assert_same_rows(counters.read(), [(0, 5), (1, 5)])
    active_dirs = {file.split("/")[-2] for file in counters.read().inputFiles()}
    assert active_dirs == {"batch-9-level-2", "batch-10-level-0"}
    superseded_dirs = {path.split("/")[-1] for path in counters.superseded()}
    assert superseded_dirs == {"batch-0-level-0", "batch-1-level-1", "batch-2-level-0"}


def test_long_running_writer_avoids_listing_and_cleans_up_only_own_batches(
    spark, counters, monkeypatch
):
    counters.commit(make_ones_df(spark, 1), 0)
    long_running_table = replace(counters, releases_folded=True)
    with monkeypatch.context() as patch:
        patch.delattr(FileStore, "glob")
        for version in range(1, 6):
            long_running_table.commit(make_ones_df(spark, 1), version)
    assert_same_rows(long_running_table.read(), [(0, 6)])
    superseded_dirs = {path.split("/")[-1] for path in long_running_table.superseded()}
    assert superseded_dirs == {"batch-0-level-0", "batch-4-level-0"}


def test_failed_batch_is_not_visible_and_can_be_retried(spark, counters):
    counters.commit(make_ones_df(spark, 1), 0)
    with pytest.raises(PySparkException, match="stopped"):
        fail_on_last_row = F.isnull(F.assert_true(F.col("id") < 8, "stopped"))
        counters.commit(make_ones_df(spark, 9).where(fail_on_last_row), 1)
    assert_same_rows(counters.read(), [(0, 1)])
    assert counters.commit(make_ones_df(spark, 1), 1)
    assert_same_rows(counters.read(), [(0, 2)])


def test_ledger_merge_is_append_only_and_idempotent(spark, warehouse, tmp_path):
    txn = [
        purchase(5, OCTOBER_DATES[1]),
        purchase(1, OCTOBER_DATES[3]),
        purchase(6, OCTOBER_DATES[3], card_no="8"),
    ]
    data_dir = warehouse(txn=txn, **make_member_tables(7, 8))

    def merge_through(day):
        options = {
            "run_day": OCTOBER_DATES[day],
            "daily_merges": 1,
            "target": str(tmp_path),
        }
        return reward_ledger_merge(spark, data_dir, **options).drop("total_txn_value")

    assert_same_rows(merge_through(2), [(7, OCTOBER_DATES[1], 5)])
    assert_same_rows(
        merge_through(3), [(7, OCTOBER_DATES[1], 5), (8, OCTOBER_DATES[3], 6)]
    )
    files_before = read_visible_files(tmp_path)
    assert merge_through(3).count() == 2
    assert read_visible_files(tmp_path) == files_before


@pytest.fixture
def restate(spark, warehouse, tmp_path):
    late_txn = purchase(3, OCTOBER_DATES[3], transaction_date=datetime(2024, 10, 1, 8))
    data_dir = warehouse(
        txn=[
            purchase(1, OCTOBER_DATES[1]),
            purchase(2, OCTOBER_DATES[2]),
            late_txn,
            late_txn,
        ]
    )

    def restate_through(day):
        options = {
            "run_day": OCTOBER_DATES[day],
            "daily_merges": 0,
            "target": str(tmp_path),
        }
        return restate_late_days(spark, data_dir, **options).select(
            "business_day", "purchases"
        )

    return restate_through


def test_late_arriving_data_rewrites_only_affected_partitions(restate, tmp_path):
    restate(2)
    files_before = read_visible_files(tmp_path / "business_day=2024-10-02")
    for _ in range(2):
        assert_same_rows(restate(3), [(OCTOBER_DATES[1], 2), (OCTOBER_DATES[2], 1)])
    assert (
        files_before
        and read_visible_files(tmp_path / "business_day=2024-10-02") == files_before
    )


@pytest.mark.parametrize("partitions_replaced", [False, True])
def test_interrupted_restatement_does_not_double_count(
    restate, monkeypatch, partitions_replaced
):
    restate(2)
    original_replace_partitions = restated.replace_partitions

    def simulate_crash(*args):
        if partitions_replaced:
            original_replace_partitions(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restated, "replace_partitions", simulate_crash)
        restate(3)
    assert_same_rows(restate(3), [(OCTOBER_DATES[1], 2), (OCTOBER_DATES[2], 1)])


def test_rolling_reach_does_not_need_previously_processed_transactions(
    spark, warehouse, tmp_path
):
    def compute_reach(txn):
        options = {"first_day": OCTOBER_DATES[5], "target": str(tmp_path)}
        return approx_rolling_reach(
            spark, warehouse(txn=txn, **make_merchant_tables()), **options
        )

    compute_reach(
        [
            purchase(1, date(2024, 9, 20), card_no="1"),
            purchase(2, OCTOBER_DATES[4], card_no="2"),
        ]
    )
    result_df = compute_reach([purchase(3, card_no="2"), purchase(4, card_no="3")])
    assert_same_rows(result_df, [(1, OCTOBER_DATES[5], 2, 3)])


def test_member_master_overwrites_existing_table(spark, warehouse, tmp_path):
    for card in (7, 8):
        data_dir = warehouse(**make_member_tables(card))
        member_master(spark, data_dir, catalog_name="members", target=str(tmp_path))
    assert_same_rows(spark.table("members").select("card_no"), [(8,)])


def test_strict_audit_writes_all_quarantine_tables_before_raising(
    spark, warehouse, tmp_path
):
    data_dir = warehouse(
        txn=[purchase(1, card_no="7x"), purchase(2)], cards=[{"card_no": ""}] * 2
    )
    with pytest.raises(RejectedRowsError):
        card_number_audit(spark, data_dir, rejects_dir=str(tmp_path), strict=True)
    for table, expected_count in {"txn": 1, "cards": 2, "contacts": 0}.items():
        quarantine_df = spark.read.parquet(str(tmp_path / "malformed_cards" / table))
        assert quarantine_df.count() == expected_count
        assert quarantine_df.columns == Warehouse(spark, data_dir).read(table).columns


def test_strict_cast_quarantines_malformed_card_numbers(spark, warehouse, tmp_path):
    data_dir = warehouse(
        txn=[purchase(1, card_no="7x"), purchase(2), purchase(3, card_no=None)]
    )
    result_df = strict_cast(spark, data_dir, rejects_dir=str(tmp_path))
    assert_same_rows(result_df.select("card_no"), [(7,), (None,)])
    assert (
        spark.read.parquet(str(tmp_path / "malformed_cards" / "txn")).first().card_no
        == "7x"
    )


def test_line_facts_are_partitioned_by_day_and_not_duplicated(
    spark, warehouse, tmp_path
):
    data_dir = warehouse(txn=[purchase(1)] * 2, txn_detail=[{"transaction_id": 1}] * 3)
    for _ in range(2):
        assert enriched_line_facts(spark, data_dir, target=str(tmp_path)).count() == 3
    partition_dirs = {key.rpartition("/")[0] for key in read_visible_files(tmp_path)}
    assert partition_dirs == {"line_facts/partition_dt=2024-10-05"}
