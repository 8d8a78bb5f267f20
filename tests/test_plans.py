"""Test the physical plan properties that determine whether a job scales."""

import re
from datetime import date

from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    first_purchases,
    read_qualifying_purchases,
)
from stampbook.plans.campaign.support import campaign_rejection_reasons
from stampbook.plans.export.documents import transaction_export
from stampbook.plans.points.balances import points_ledger
from stampbook.plans.warehouse.statements import sql_preview
from stampbook.sinks.files import write_parquet
from stampbook.sources.warehouse import Warehouse
from tests.comparison import get_query_plan


def find_table_scans(table: str, plan: str) -> list[str]:
    scans = [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]
    assert scans
    return scans


def test_load_date_range_prunes_partitions(spark, odd_dir, tmp_path):
    partitioned_warehouse = Warehouse(spark, str(tmp_path))
    txn_df = Warehouse(spark, odd_dir).read("txn")
    write_parquet(
        txn_df, partitioned_warehouse.path("txn"), partition_by=["partition_dt"]
    )
    plan = get_query_plan(
        partitioned_warehouse.loads(date(2024, 10, 1), date(2024, 10, 5))
    )
    assert re.search(r"PartitionFilters: .*>= 2024-10-01.*<= 2024-10-05", plan)


def test_campaign_pushes_down_filters_and_ranks_before_shuffle(spark, sample_dir):
    qualifying_df = read_qualifying_purchases(
        Warehouse(spark, sample_dir), DEFAULT_RULES, date(2024, 10, 5)
    )
    plan = get_query_plan(
        first_purchases(qualifying_df).select("card_no", "transaction_id")
    )
    (scan,) = find_table_scans("txn", plan)
    assert "GreaterThanOrEqual(total_txn_value,30.0)" in scan
    assert "merch_ref" not in scan and "terminal_id" not in scan
    assert "row_number(), 1, Partial" in plan


def test_rejection_reasons_scan_each_table_once(spark, sample_dir):
    reasons_df = campaign_rejection_reasons(spark, sample_dir)
    reasons_df.collect()
    final_plan, _ = get_query_plan(reasons_df).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 3


def test_export_pushes_down_date_and_id_filters_without_python_udfs(spark, sample_dir):
    plan = get_query_plan(transaction_export(spark, sample_dir))
    for scan in find_table_scans("txn", plan):
        assert "GreaterThanOrEqual(partition_dt,2024-10-05)" in scan
        assert "LessThanOrEqual(partition_dt,2024-10-05)" in scan
    assert all(
        "EqualTo(snapshot_date,2024-10-05)" in scan
        for scan in find_table_scans("contacts", plan)
    )
    (detail_scan,) = find_table_scans("txn_detail", plan)
    assert "GreaterThanOrEqual(transaction_id," in detail_scan
    assert "Python" not in plan and "Arrow" not in plan


def test_export_uses_salted_joins_above_broadcast_limit(spark, sample_dir, large_scale):
    plan = get_query_plan(transaction_export(spark, sample_dir))
    assert "BroadcastExchange" not in plan and "_salt" in plan


def test_points_ledger_splits_hot_card_across_window_partitions(
    spark, sample_dir, large_scale
):
    plan = get_query_plan(points_ledger(spark, sample_dir))
    assert re.search(r"hashpartitioning\(card_no#\w+, _slice#", plan)


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(sql_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
