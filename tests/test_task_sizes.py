"""Test that header/line joins scale task count with row count and avoid redundant shuffles."""

import re

import pytest

from stampbook.definitions import load_sql_definition
from stampbook.operators.joins import BROADCAST_BYTES_SETTING
from stampbook.operators.skew import ROWS_PER_TASK_CONF_KEY
from stampbook.plans.export.documents import transaction_export
from stampbook.plans.sales.products import category_sales, top_products_per_outlet
from stampbook.plans.steps.export import join_header_detail
from stampbook.streaming import ingest
from tests.comparison import assert_matches_sql, get_query_plan
from tests.odd_rows import generate_edge_case_tables
from tests.tables import make_merchant_tables, purchase, session_settings


def baskets(num_baskets):
    """Build tables with five rows per basket: two duplicate headers and three line items."""
    line_item = {"product_code": "5", "qty": 1.0, "value": "2.5"}
    return make_merchant_tables() | {
        "txn": [purchase(i) for i in range(num_baskets)] * 2,
        "txn_detail": [
            line_item | {"transaction_id": i + 1} for i in range(num_baskets)
        ]
        * 3,
    }


def assert_task_count_scales_with_rows(spark, warehouse, job):
    for num_baskets, expected_tasks in ((110, 6), (450, 23)):
        data_dir = warehouse(**baskets(num_baskets))
        with session_settings(spark, {ROWS_PER_TASK_CONF_KEY: "100"}):
            result_df = job(spark, data_dir)
        partition_counts = re.findall(
            r"hashpartitioning\([^)]*transaction_id[^)]*, (\d+)\)",
            get_query_plan(result_df),
        )
        assert set(partition_counts) == {str(expected_tasks)}
        assert_matches_sql(result_df, data_dir, load_sql_definition(job))


def test_category_sales_task_count_scales_with_rows(spark, warehouse):
    assert_task_count_scales_with_rows(spark, warehouse, category_sales)


def test_top_products_task_count_scales_with_rows(spark, warehouse):
    assert_task_count_scales_with_rows(spark, warehouse, top_products_per_outlet)


def test_header_detail_join_task_count_scales_with_rows(spark, warehouse):
    assert_task_count_scales_with_rows(spark, warehouse, join_header_detail)


def shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_streaming_export_shuffles_headers_once_and_never_shuffles_json(
    spark, warehouse, tmp_path, monkeypatch, limit
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan(df):
        if "products" in df.columns:
            plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    data_dir = warehouse(**generate_edge_case_tables())
    job = ingest.stream_transaction_export
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: limit, ROWS_PER_TASK_CONF_KEY: "100"}
    ):
        result_df = job(spark, data_dir, target=str(tmp_path))
    (shuffle_inputs,) = map(shuffled_columns, plans)
    assert sum("merch_ref#" in columns for columns in shuffle_inputs) == 1
    assert not any("products#" in columns for columns in shuffle_inputs)
    assert_matches_sql(result_df, data_dir, load_sql_definition(job))


def test_daily_export_shuffles_headers_once(spark, warehouse):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(transaction_export(spark, warehouse(**baskets(10))))
    assert sum("merch_ref#" in columns for columns in shuffled_columns(plan)) == 1
